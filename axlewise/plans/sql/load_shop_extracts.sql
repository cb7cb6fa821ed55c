WITH RECURSIVE distinct_rows AS (
  SELECT 'shop_customers' AS table_name, customer_id AS row_id, NULL AS parent, NULL AS parent_id, copies
    FROM (SELECT *, count(*) AS copies FROM shop_customers GROUP BY ALL)
  UNION ALL SELECT 'shop_transactions', transaction_id, 'shop_customers', customer_id, copies
    FROM (SELECT *, count(*) AS copies FROM shop_transactions GROUP BY ALL)
  UNION ALL SELECT 'shop_refunds', refund_id, 'shop_transactions', transaction_id, copies
    FROM (SELECT *, count(*) AS copies FROM shop_refunds GROUP BY ALL)
  UNION ALL SELECT 'shop_items', item_id, 'shop_transactions', transaction_id, copies
    FROM (SELECT *, count(*) AS copies FROM shop_items GROUP BY ALL)),
keys AS (
  SELECT table_name, row_id, min(parent) AS parent, min(parent_id) AS parent_id, count(*) AS distinct_rows,
    sum(copies)::BIGINT AS input_rows
  FROM distinct_rows
  GROUP BY table_name, row_id),
sound AS (SELECT * FROM keys WHERE row_id IS NOT NULL AND distinct_rows = 1),
loaded AS (
  SELECT table_name, row_id FROM sound WHERE parent_id IS NULL
  UNION ALL
  SELECT sound.table_name, sound.row_id
  FROM sound JOIN loaded ON sound.parent = loaded.table_name AND sound.parent_id = loaded.row_id)
SELECT own.table_name, own.row_id,
  CASE WHEN own.row_id IS NULL THEN 'null_key'
       WHEN own.distinct_rows > 1 THEN 'key_conflict'
       WHEN loaded.row_id IS NOT NULL THEN 'loaded'
       WHEN above.row_id IS NULL THEN 'orphan'
       ELSE 'parent_rejected' END AS outcome,
  own.distinct_rows, own.input_rows
FROM keys AS own
LEFT JOIN loaded ON loaded.table_name = own.table_name AND loaded.row_id = own.row_id
LEFT JOIN keys AS above ON above.table_name = own.parent AND above.row_id = own.parent_id
