SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month, avg(review_score) AS avg_review_score,
       count(review_score) AS scored_orders
FROM m WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1
