SELECT customer_state, count(DISTINCT customer_unique_id) AS customer_count FROM c GROUP BY 1
