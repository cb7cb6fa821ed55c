SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month_start, payment_method,
  count(*) AS transaction_count,
  count(refunds) AS refunded_count, coalesce(sum(order_total), 0) AS sold, coalesce(sum(paid_back), 0) AS refunded,
  CAST(refunded AS DOUBLE) / nullif(sold, 0) AS refund_rate
FROM ${transactions}
LEFT JOIN (SELECT transaction_id, count(*) AS refunds, sum(amount_refunded) AS paid_back FROM ${refunds} GROUP BY ALL)
  USING (transaction_id)
GROUP BY month_start, payment_method
