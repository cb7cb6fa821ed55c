WITH offers AS (SELECT *, (received_at, document_no, item_position) AS precedence FROM ${offers})
SELECT table_name, row_id, parent_id, label, email, phone, address, happened_at, quantity, amount
FROM (
  SELECT 'customers' AS table_name, customer_id AS row_id, name AS label, email, phone, address, precedence FROM offers
  UNION ALL BY NAME
  SELECT 'transactions' AS table_name, transaction_id AS row_id, customer_id AS parent_id, payment_method AS label,
    transaction_date AS happened_at, order_total AS amount, precedence FROM offers
  UNION ALL BY NAME
  SELECT 'refunds' AS table_name, refund_id AS row_id, transaction_id AS parent_id, reason AS label,
    refund_date AS happened_at, amount_refunded AS amount, precedence FROM offers
  UNION ALL BY NAME
  SELECT 'items' AS table_name, item_id AS row_id, transaction_id AS parent_id, item_name AS label,
    quantity, unit_price AS amount, precedence FROM offers)
WHERE row_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY table_name, row_id ORDER BY precedence DESC) = 1
