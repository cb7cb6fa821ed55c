(SELECT * REPLACE (
   if(regexp_full_match(customer_id, '[0-9]{1,18}'), TRY_CAST(customer_id AS BIGINT), NULL) AS customer_id,
   if(regexp_full_match(transaction_id, '[0-9]{1,18}'), TRY_CAST(transaction_id AS BIGINT), NULL) AS transaction_id,
   if(regexp_full_match(refund_id, '[0-9]{1,18}'), TRY_CAST(refund_id AS BIGINT), NULL) AS refund_id,
   if(regexp_full_match(item_id, '[0-9]{1,18}'), TRY_CAST(item_id AS BIGINT), NULL) AS item_id,
   if(regexp_full_match(transaction_date, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d'),
      TRY_CAST(transaction_date || 'Z' AS TIMESTAMPTZ), NULL) AS transaction_date,
   if(regexp_full_match(refund_date, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d'),
      TRY_CAST(refund_date || 'Z' AS TIMESTAMPTZ), NULL) AS refund_date)
 FROM ${document_items})
