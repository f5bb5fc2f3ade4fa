SELECT order_id, customer_unique_id, order_purchase_timestamp, customer_state, order_gmv, category_set FROM m
WHERE order_purchase_timestamp >= TIMESTAMP '2022-01-01' AND order_purchase_timestamp < TIMESTAMP '2023-01-01'
  AND order_gmv BETWEEN 50 AND 500 AND customer_state IN ('PX', 'LT')
  AND (list_contains(category_set, 'pantry_reuse') OR list_contains(category_set, 'desk_extra'))
