-- Everyone who can be reached through shared contact values.
WITH RECURSIVE held AS (
    SELECT * FROM (
        SELECT customer_id, 'email' AS kind, email AS value FROM canonical_contacts
        UNION ALL
        SELECT customer_id, 'phone', phone FROM canonical_contacts
    )
    WHERE value != ''
    QUALIFY count(*) OVER (PARTITION BY kind, value) <= 20
), links AS (
    SELECT one.customer_id AS here, other.customer_id AS there
    FROM held AS one JOIN held AS other USING (kind, value)
), reachable AS (
    SELECT customer_id, customer_id AS here FROM personal_information
    UNION
    SELECT customer_id, there FROM reachable JOIN links USING (here)
)
SELECT customer_id, min(here) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY ALL
