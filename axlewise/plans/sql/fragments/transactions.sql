(SELECT * FROM (SELECT DISTINCT * FROM shop_transactions WHERE transaction_id IS NOT NULL)
 QUALIFY count(*) OVER (PARTITION BY transaction_id) = 1)
