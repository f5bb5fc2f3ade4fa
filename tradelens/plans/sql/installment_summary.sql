SELECT p.payment_installments, count(p.order_id) AS payment_records, count(DISTINCT o.order_id) AS order_count,
       avg(p.payment_value) AS avg_value
FROM o LEFT JOIN p ON o.order_id = p.order_id GROUP BY 1
