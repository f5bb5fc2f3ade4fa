SELECT count(order_id) AS total_orders,
       coalesce(sum(coalesce(order_item_value, 0) + coalesce(order_freight_value, 0)), 0) AS total_revenue,
       count(DISTINCT customer_unique_id) AS total_customers, coalesce(avg(review_score), 0) AS avg_review_score
FROM m
WHERE order_purchase_timestamp >= TIMESTAMP '2022-01-01' AND order_purchase_timestamp < TIMESTAMP '2023-07-01'
  AND customer_state IN ('PX', 'RQ', 'MV')
  AND (list_contains(payment_type_set, 'credit_card') OR list_contains(payment_type_set, 'debit_card'))
