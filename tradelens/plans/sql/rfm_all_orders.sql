SELECT customer_unique_id,
       CAST(date_diff('day', CAST(max(order_purchase_timestamp) AS DATE), CAST((SELECT t FROM anchor) AS DATE)) AS INTEGER) AS recency_days,
       count(*) AS frequency_orders, sum(coalesce(order_item_value, 0)) AS monetary_value,
       avg(coalesce(items_per_order, 0)) AS avg_items_per_order
FROM m WHERE customer_unique_id IS NOT NULL GROUP BY 1
