(SELECT * FROM (SELECT DISTINCT * FROM shop_items WHERE item_id IS NOT NULL)
 QUALIFY count(*) OVER (PARTITION BY item_id) = 1)
