SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month, count(DISTINCT order_id) AS total_orders,
       count(DISTINCT order_id) FILTER (WHERE order_status = 'delivered') AS delivered_orders
FROM o WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1
