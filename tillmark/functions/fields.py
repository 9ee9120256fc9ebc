"""Split delimited records into fields, and parse and format field values.

The dialect is strict: a field is either fully double-quoted, with embedded quotes doubled, or
contains no quotes. An unquoted empty field is null and a quoted one is an empty string.
"""

from tillmark.functions.columns import quoted
from tillmark.schemas import ID, TEXT, TIME

TAB = "\t"

# Accepted formats for IDs, decimals and timestamps (day first or year first).
_ID_PATTERN = r"^[+-]?\d+\z"
_DECIMAL_PATTERN = r"^[+-]?\d+(\.\d+)?\z"
_TIME_PATTERN = (
    r"^(?:(\d\d?)\.(\d\d?)\.(?!0000)(\d{4})|(?!0000)(\d{4})\.(\d\d?)\.(\d\d?))"
    r" (\d\d?:\d\d?(?::\d\d?(?:\.\d{1,6})?)?)\z"
)
# Only one of the two date formats matches, so the other's capture groups are empty.
_TIME_AS_ISO = "$3$4-$2$5-$1$6 $7"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_TEXT = '[^"]*+(?:""[^"]*+)*+'


def resolve_separator(file_format: str, separator: str = TAB) -> str:
    """Return a tab for ``'TSV'``; otherwise validate and return ``separator``."""
    if file_format == "TSV":
        return TAB
    if len(separator) != 1 or separator in '"\r\n':
        raise ValueError(
            "The separator must be one character other than a quote or a line break"
        )
    return separator


def build_multiline_patterns(separator: str) -> dict[str, str]:
    """Build regexes for the first, middle and last lines of a multiline record."""
    sep_pattern, field_pattern = _build_separator_and_field_patterns(separator)
    return {
        "opens": rf'^(?:{field_pattern}{sep_pattern})*+"{_QUOTED_TEXT}\z',
        "inside": rf'^{_QUOTED_TEXT}(?:"{sep_pattern}(?:{field_pattern}{sep_pattern})*+"{_QUOTED_TEXT})?\z',
        "closes": rf'^{_QUOTED_TEXT}"(?:{sep_pattern}{field_pattern})*+\r?\z',
    }


def _build_separator_and_field_patterns(separator: str) -> tuple[str, str]:
    # Escaping the separator this way lets split() use its fast path and skip the regex engine.
    sep_pattern = separator if separator.isalnum() else f"\\{separator}"
    return sep_pattern, rf'(?:"{_QUOTED_TEXT}"|[^"{sep_pattern}]*+)'


def split_record(record: str, separator: str) -> str:
    """Split a record into raw fields, keeping quotes. A misplaced or unclosed quote yields null."""
    sep_pattern, field_pattern = _build_separator_and_field_patterns(separator)
    record_pattern = quoted(rf"^{field_pattern}(?:{sep_pattern}{field_pattern})*+\z")
    capture_pattern = quoted(f"({field_pattern}){sep_pattern}")
    return f"""CASE
        WHEN NOT contains({record}, '"') THEN split({record}, {quoted(sep_pattern)}, -1)
        WHEN {record} RLIKE {record_pattern}
        THEN regexp_extract_all(concat({record}, {quoted(separator)}), {capture_pattern}, 1)
    END"""


def unquote_field(field: str) -> str:
    """Strip enclosing quotes and unescape embedded ones. An unquoted empty field becomes null."""
    return f"""CASE
        WHEN startswith({field}, '"') THEN replace(substr({field}, 2, length({field}) - 2), '""', '"')
        WHEN {field} != '' THEN {field}
    END"""


def parse_value(text: str, data_type: str) -> str:
    """Parse a field as ``data_type``, returning null if it is malformed or out of range.

    Strings are returned unchanged. Other values are trimmed, and extra decimal places are rounded
    half away from zero.
    """
    if data_type == TEXT:
        return text
    trimmed = normalized = f"trim({text})"
    pattern = quoted(
        {ID: _ID_PATTERN, TIME: _TIME_PATTERN}.get(data_type, _DECIMAL_PATTERN)
    )
    if data_type == TIME:
        normalized = f"regexp_replace({trimmed}, {pattern}, '{_TIME_AS_ISO}')"
    return f"CASE WHEN {trimmed} RLIKE {pattern} THEN try_cast({normalized} AS {data_type}) END"


def format_value(value: str, data_type: str) -> str:
    """Format a value for ``parse_value``, with day-first timestamps and no scientific notation."""
    text = f"try_cast({value} AS string)"
    if data_type == TIME:
        iso_date_pattern = quoted(r"^(\d{4})-(\d\d)-(\d\d)")
        return f"regexp_replace({text}, {iso_date_pattern}, '$3.$2.$1')"
    return text
