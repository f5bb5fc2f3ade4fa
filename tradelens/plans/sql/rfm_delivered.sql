SELECT customer_unique_id,
       CAST(date_diff('day', CAST(max(order_purchase_timestamp) AS DATE), CAST((SELECT t FROM anchor) AS DATE)) AS INTEGER) AS recency_days,
       count(*) AS frequency_orders, sum(coalesce(order_gmv, 0)) AS monetary_value
FROM m WHERE order_status = 'delivered' AND customer_unique_id IS NOT NULL GROUP BY 1
