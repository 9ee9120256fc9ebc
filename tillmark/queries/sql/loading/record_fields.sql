-- One row per field of every data record that has the right shape, with its typed value.
WITH patterned AS (
    SELECT
        *,
        IF(file_format = 'TSV', chr(9), ',') AS separator,
        '("(?:[^"]|"")*"|[^"' || separator || ']*)' || separator AS field
    FROM import_records
    WHERE line_no > 1
), split AS (
    SELECT *, regexp_extract_all(record_text || separator, field, 1) AS raw
    FROM patterned
    WHERE regexp_full_match(record_text || separator, '(?:' || field || ')*')
), texts AS (
    SELECT
        record_id, delivery_id, table_name, place, column_name, kind,
        raw[place] AS written,
        IF(written LIKE '"%', replace(written[2:-2], '""', '"'), nullif(written, '')) AS text,
        trim(text, ' ') AS bare
    FROM split JOIN declared_columns USING (table_name)
    WHERE len(raw) = width
), spelled AS (
    SELECT
        *,
        regexp_full_match(bare, '[+-]?\d+') AS is_whole,
        regexp_full_match(bare, '[+-]?\d+(\.\d+)?') AS is_decimal,
        regexp_full_match(
            bare,
            '(\d\d?\.\d\d?\.\d{4}|\d{4}\.\d\d?\.\d\d?)'
            || ' ([01]?\d|2[0-3]):[0-5]?\d(:[0-5]?\d(\.\d{1,6})?)?'
        ) AS is_time,
        string_split(split_part(bare, ' ', 1), '.') AS day_parts,
        IF(len(day_parts[1]) = 4, day_parts, list_reverse(day_parts)) AS ymd,
        regexp_split_to_array(split_part(bare, ' ', 2), '[:.]') AS hms
    FROM texts
)
SELECT
    record_id, delivery_id, table_name, place, column_name, text,
    CASE WHEN kind = 'id' AND is_whole THEN try_cast(bare AS BIGINT) END AS id,
    CASE WHEN kind = 'money' AND is_decimal THEN try_cast(bare AS DECIMAL(12, 2)) END AS money,
    CASE WHEN kind = 'quantity' AND is_decimal THEN try_cast(bare AS DECIMAL(18, 9)) END AS amount,
    CASE WHEN kind = 'time' AND is_time AND ymd[1] != '0000' THEN try(
        make_timestamp(ymd[1]::INT, ymd[2]::INT, ymd[3]::INT, hms[1]::INT, hms[2]::INT, 0)
        + to_seconds(coalesce(hms[3]::INT, 0))
        + to_microseconds(rpad(coalesce(hms[4], ''), 6, '0')::INT)
    ) END AS time,
    text IS NULL OR kind = 'text' OR coalesce(id, money, amount, epoch(time)) IS NOT NULL AS fits
FROM spelled
