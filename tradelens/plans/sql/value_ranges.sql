SELECT CAST(min(order_purchase_timestamp) AS DATE) AS min_purchase_date, CAST(max(order_purchase_timestamp) AS DATE) AS max_purchase_date,
       min(coalesce(order_gmv, 0)) AS min_gmv, max(coalesce(order_gmv, 0)) AS max_gmv
FROM m
