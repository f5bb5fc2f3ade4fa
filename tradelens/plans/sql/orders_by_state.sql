SELECT customer_state, count(*) AS order_count FROM m WHERE customer_state IS NOT NULL GROUP BY 1
