WITH rfm AS (
  SELECT customer_unique_id,
         CAST(date_diff('day', CAST(max(order_purchase_timestamp) AS DATE), CAST((SELECT t FROM anchor) AS DATE)) AS INTEGER) AS recency_days,
         count(*) AS frequency_orders, sum(coalesce(order_gmv, 0)) AS monetary_value
  FROM m WHERE order_status = 'delivered' AND customer_unique_id IS NOT NULL GROUP BY 1),
cs AS (SELECT customer_unique_id, avg(items_per_order) AS a FROM m WHERE customer_unique_id IS NOT NULL GROUP BY 1),
recent AS (SELECT customer_unique_id FROM m WHERE order_purchase_timestamp IS NOT NULL
           QUALIFY row_number() OVER (ORDER BY order_purchase_timestamp DESC, order_id) <= 2000)
SELECT rfm.customer_unique_id, recency_days, frequency_orders, monetary_value, coalesce(cs.a, 1.0) AS avg_items_per_order
FROM rfm LEFT JOIN cs ON rfm.customer_unique_id = cs.customer_unique_id
WHERE rfm.customer_unique_id IN (SELECT customer_unique_id FROM recent WHERE customer_unique_id IS NOT NULL)
