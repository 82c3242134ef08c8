-- Products linked by chains of shared GTINs, from the transitive closure of the links.
WITH RECURSIVE carried AS (
    SELECT DISTINCT product_id, lower(rtrim(code, ' ')) AS gtin
    FROM (
        SELECT product_id, identifier_type_id, identifier_code AS code FROM order_lines
        UNION ALL
        SELECT product_id, unnest(identifiers, recursive := true) FROM partner_items
    )
    SEMI JOIN products USING (product_id)
    WHERE identifier_type_id = (SELECT gtin_type_id FROM edi_settings) AND rtrim(code, ' ') != ''
),
reachable AS (
    SELECT product_id, product_id AS other_id FROM products
    UNION
    SELECT reachable.product_id, there.product_id
    FROM reachable
    JOIN carried AS here ON here.product_id = other_id
    JOIN carried AS there ON there.gtin = here.gtin
),
members AS (
    SELECT product_id, min(other_id) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY product_id
),
gtins AS (
    SELECT cluster_id, count(DISTINCT gtin) AS gtin_count
    FROM members
    LEFT JOIN carried USING (product_id)
    GROUP BY cluster_id
)
SELECT product_id, cluster_id, cluster_size, gtin_count FROM members JOIN gtins USING (cluster_id)
