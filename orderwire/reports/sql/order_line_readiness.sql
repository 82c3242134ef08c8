-- Each fault of an order line that would make a change fail or miss it.
WITH lines AS (
    SELECT *,
           if(identifier_type_id = (SELECT gtin_type_id FROM edi_settings), lower(rtrim(identifier_code, ' ')), NULL)
               AS gtin
    FROM order_lines
)
SELECT line_id, 'UNKNOWN_ORDER' AS problem, order_id FROM lines ANTI JOIN purchase_orders USING (order_id)
UNION ALL
SELECT line_id, 'UNKNOWN_PRODUCT', order_id FROM lines ANTI JOIN products USING (product_id)
UNION ALL
SELECT line_id, 'UNKNOWN_UNIT', order_id FROM lines ANTI JOIN measure_units USING (unit_id)
UNION ALL
SELECT line_id, 'BAD_RATE', order_id FROM lines JOIN measure_units USING (unit_id) WHERE rate IS NULL OR rate = 0
UNION ALL
SELECT line_id, 'NO_GTIN', order_id FROM lines WHERE gtin IS NULL
UNION ALL
SELECT line_id, 'SHADOWED', order_id FROM lines WHERE gtin IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id, gtin ORDER BY line_no NULLS LAST, line_id) > 1
