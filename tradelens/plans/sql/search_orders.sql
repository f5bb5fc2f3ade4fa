SELECT order_id, customer_unique_id, order_purchase_timestamp, order_status, order_gmv FROM m
WHERE regexp_matches(order_id, 'A0[0-9]F', 'i') OR coalesce(regexp_matches(customer_unique_id, 'A0[0-9]F', 'i'), false)
