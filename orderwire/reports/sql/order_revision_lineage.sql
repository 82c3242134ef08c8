-- Each order's original, found by walking down from the originals; loops are never reached.
WITH RECURSIVE descent AS (
    SELECT order_id, order_id AS root_order_id, 0 AS depth
    FROM purchase_orders
    WHERE previous_order_id IS NULL OR previous_order_id NOT IN (SELECT order_id FROM purchase_orders)
    UNION ALL
    SELECT successor.order_id, root_order_id, depth + 1
    FROM descent
    JOIN purchase_orders AS successor ON successor.previous_order_id = descent.order_id
)
SELECT order_id,
       root_order_id,
       depth,
       nullif(count(root_order_id) OVER (PARTITION BY root_order_id), 0) AS family_size,
       NOT EXISTS (FROM purchase_orders AS later WHERE later.previous_order_id = this.order_id) AS is_current
FROM purchase_orders AS this
LEFT JOIN descent USING (order_id)
