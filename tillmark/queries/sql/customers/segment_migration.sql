-- Every snapshot against the one a month earlier.
WITH moves AS (
    SELECT
        later.as_of,
        IF(earlier.as_of IS NULL, -1, coalesce(earlier.customer_segment, 0)) AS from_segment,
        coalesce(later.customer_segment, 0) AS to_segment,
        count(*) AS customers
    FROM segment_history AS later
    LEFT JOIN segment_history AS earlier
        ON earlier.customer_id = later.customer_id AND earlier.as_of = later.as_of - INTERVAL 1 MONTH
    WHERE later.as_of >= '2024-02-01'
    GROUP BY ALL
)
SELECT *, customers / sum(customers) OVER (PARTITION BY as_of, from_segment) AS share FROM moves
