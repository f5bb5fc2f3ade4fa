SELECT payment_type, count(*) AS payment_records, count(DISTINCT order_id) AS order_count,
       sum(payment_value) AS total_value, avg(payment_value) AS avg_value
FROM p GROUP BY 1
