SELECT customer_unique_id, count(*) AS total_orders, sum(coalesce(order_gmv, 0)) AS total_gmv,
       min(order_purchase_timestamp) AS first_order_ts, max(order_purchase_timestamp) AS last_order_ts,
       avg(items_per_order) AS avg_items_per_order,
       CAST(date_diff('day', CAST(max(order_purchase_timestamp) AS DATE), CAST((SELECT t FROM anchor) AS DATE)) AS INTEGER) AS days_since_last_order,
       max(customer_state) AS customer_state
FROM m WHERE customer_unique_id IS NOT NULL GROUP BY 1
