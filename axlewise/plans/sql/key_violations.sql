WITH keys AS (
  SELECT 'shop_customers' AS table_name, customer_id AS key_value, NULL AS parent, NULL AS parent_key
    FROM shop_customers
  UNION ALL SELECT 'shop_transactions', transaction_id, 'shop_customers', customer_id FROM shop_transactions
  UNION ALL SELECT 'shop_refunds', refund_id, 'shop_transactions', transaction_id FROM shop_refunds
  UNION ALL SELECT 'shop_items', item_id, 'shop_transactions', transaction_id FROM shop_items)
SELECT table_name, if(key_value IS NULL, 'null_key', 'duplicate_key') AS violation, key_value, count(*) AS row_count
FROM keys
GROUP BY table_name, key_value
HAVING key_value IS NULL OR count(*) > 1
UNION ALL
SELECT child.table_name, 'orphan', child.parent_key, count(*)
FROM keys AS child ANTI JOIN keys ON keys.table_name = child.parent AND keys.key_value = child.parent_key
WHERE child.parent_key IS NOT NULL
GROUP BY ALL
