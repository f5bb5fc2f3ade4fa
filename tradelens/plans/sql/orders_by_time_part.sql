SELECT 'day_of_week' AS time_part, CAST(dayofweek(order_purchase_timestamp) + 1 AS INTEGER) AS value, count(*) AS order_count
FROM o WHERE order_purchase_timestamp IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'hour', CAST(hour(order_purchase_timestamp) AS INTEGER), count(*) FROM o WHERE order_purchase_timestamp IS NOT NULL GROUP BY 2
