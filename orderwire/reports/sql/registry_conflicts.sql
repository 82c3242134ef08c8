-- Order numbers and days that stand for several orders.
SELECT lower(rtrim(doc_name, ' ')) AS order_number,
       doc_date::DATE AS order_day,
       count(DISTINCT doc_id) AS order_count,
       count(*) AS message_count,
       max(doc_id) AS chosen_order_id,
       list_sort(list(DISTINCT doc_id))[:-2] AS hidden_order_ids
FROM registry
WHERE lower(rtrim(doc_type, ' ')) = 'tp_storerequests'
  AND doc_id IS NOT NULL AND doc_name IS NOT NULL AND doc_date IS NOT NULL
GROUP BY order_number, order_day
HAVING order_count > 1
