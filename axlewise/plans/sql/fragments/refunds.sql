(SELECT * FROM (SELECT DISTINCT * FROM shop_refunds WHERE refund_id IS NOT NULL)
 QUALIFY count(*) OVER (PARTITION BY refund_id) = 1)
