SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month, order_status, count(DISTINCT order_id) AS order_count
FROM o WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1, 2
