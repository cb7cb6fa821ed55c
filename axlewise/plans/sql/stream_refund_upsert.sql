SELECT refund_id, transaction_id, reason, amount_refunded, refund_date, document_no
FROM (SELECT * FROM ${offers} WHERE refund_id IS NOT NULL UNION ALL BY NAME SELECT * FROM ${refunds})
QUALIFY row_number() OVER (PARTITION BY refund_id ORDER BY received_at DESC NULLS LAST, document_no DESC) = 1
