SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS month, p.payment_type, count(*) AS payment_records
FROM p JOIN o ON p.order_id = o.order_id
WHERE o.order_purchase_timestamp IS NOT NULL AND p.payment_type IS NOT NULL AND p.payment_type <> 'not_defined'
GROUP BY 1, 2
