SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month, count(DISTINCT order_id) AS order_count,
       CAST(round(sum(CAST(coalesce(order_item_value, 0) AS DECIMAL(38, 10)) + CAST(coalesce(order_freight_value, 0) AS DECIMAL(38, 10))), 2) AS DOUBLE) AS revenue
FROM m
WHERE order_purchase_timestamp >= TIMESTAMP '2022-01-01' AND order_purchase_timestamp < TIMESTAMP '2023-07-01'
  AND customer_state IN ('PX', 'RQ', 'MV')
  AND (list_contains(payment_type_set, 'credit_card') OR list_contains(payment_type_set, 'debit_card'))
GROUP BY 1
