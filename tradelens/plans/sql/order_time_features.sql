SELECT order_id, CAST(hour(order_purchase_timestamp) AS INTEGER) AS purchase_hour,
       CAST(dayofweek(order_purchase_timestamp) + 1 AS INTEGER) AS purchase_dow,
       CAST(month(order_purchase_timestamp) AS INTEGER) AS purchase_month,
       CAST(year(order_purchase_timestamp) AS INTEGER) AS purchase_year,
       CAST(date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE)) AS INTEGER) AS delivery_time_days,
       CAST(date_diff('day', CAST(order_estimated_delivery_date AS DATE), CAST(order_delivered_customer_date AS DATE)) AS INTEGER) AS delivery_delay_days,
       CAST(coalesce(list_contains(payment_type_set, 'credit_card'), false) AS INTEGER) AS is_credit_card
FROM m
