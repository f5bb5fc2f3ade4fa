SELECT c.customer_unique_id, i.product_id, CAST(count(*) AS DOUBLE) AS implicit_rating
FROM o JOIN c ON o.customer_id = c.customer_id JOIN i ON o.order_id = i.order_id
WHERE o.order_status = 'delivered' GROUP BY 1, 2
