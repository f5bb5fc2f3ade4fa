SELECT delay_bucket, count(DISTINCT order_id) AS order_count FROM (
  SELECT order_id,
    CASE WHEN order_delivered_customer_date IS NULL OR order_estimated_delivery_date IS NULL THEN 'missing'
         WHEN order_delivered_customer_date <= order_estimated_delivery_date THEN 'on_time_or_early'
         WHEN epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date) <= 3 * 86400000000 THEN 'late_1_3_days'
         WHEN epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date) <= 7 * 86400000000 THEN 'late_4_7_days'
         ELSE 'late_over_7_days' END AS delay_bucket
  FROM o WHERE order_purchase_timestamp IS NOT NULL) GROUP BY 1
