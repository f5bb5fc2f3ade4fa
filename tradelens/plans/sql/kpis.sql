SELECT count(order_id) AS total_orders,
       coalesce(sum(coalesce(order_item_value, 0) + coalesce(order_freight_value, 0)), 0) AS total_revenue,
       count(DISTINCT customer_unique_id) AS total_customers, coalesce(avg(review_score), 0) AS avg_review_score
FROM m
