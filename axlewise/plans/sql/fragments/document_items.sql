(SELECT document_no, received_at, item_position, doc IS NULL AS malformed,
   doc ->> '$.customer_id' AS customer_id,
   doc ->> '$.refund_id' AS refund_id,
   doc ->> '$.transaction_id' AS transaction_id,
   doc ->> '$.reason' AS reason,
   if(json_type(doc, '$.amount_refunded') IN ${number},
     TRY_CAST(doc ->> '$.amount_refunded' AS DECIMAL(10,2)), NULL) AS amount_refunded,
   doc ->> '$.refund_date' AS refund_date,
   doc ->> '$.customer_details.name' AS name,
   doc ->> '$.customer_details.email' AS email,
   doc ->> '$.customer_details.phone' AS phone,
   doc ->> '$.customer_details.address' AS address,
   doc ->> '$.transaction_details.payment_method' AS payment_method,
   doc ->> '$.transaction_details.transaction_date' AS transaction_date,
   if(json_type(doc, '$.transaction_details.order_total') IN ${number},
     TRY_CAST(doc ->> '$.transaction_details.order_total' AS DECIMAL(10,2)), NULL) AS order_total,
   item ->> '$.item_id' AS item_id,
   item ->> '$.item_name' AS item_name,
   if(json_type(item, '$.quantity') IN ${whole_number}, TRY_CAST(item ->> '$.quantity' AS INT), NULL) AS quantity,
   if(json_type(item, '$.unit_price') IN ${number},
     TRY_CAST(item ->> '$.unit_price' AS DECIMAL(10,2)), NULL) AS unit_price
 FROM (
   SELECT *, unnest(items) AS item,
     CAST(unnest(if(len(items) > 0, range(1, len(items) + 1), [0])) AS INTEGER) AS item_position
   FROM (
     SELECT *, json_extract(doc, '$.transaction_details.order_items[*]') AS items
     FROM (SELECT *, if(json_type(TRY_CAST(body AS JSON)) = 'OBJECT', TRY_CAST(body AS JSON), NULL) AS doc
           FROM refund_documents))))
