WITH totals AS (
  SELECT transaction_id, order_total,
    CAST((SELECT coalesce(sum(CAST(quantity AS DECIMAL(20, 0)) * unit_price), 0) FROM ${items} AS i
          WHERE i.transaction_id = t.transaction_id) AS DECIMAL(38, 2)) AS items_total,
    CAST((SELECT coalesce(sum(amount_refunded), 0) FROM ${refunds} AS r
          WHERE r.transaction_id = t.transaction_id) AS DECIMAL(38, 2)) AS refunded_total
  FROM ${transactions} AS t)
SELECT *, order_total <> items_total AS total_differs, refunded_total > order_total AS over_refunded
FROM totals
WHERE total_differs OR over_refunded
