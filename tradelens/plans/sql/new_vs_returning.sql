SELECT month, buyer_type, count(DISTINCT order_id) AS order_count FROM (
  SELECT order_id, strftime(order_purchase_timestamp, '%Y-%m') AS month,
         CASE WHEN strftime(order_purchase_timestamp, '%Y-%m') =
                   min(strftime(order_purchase_timestamp, '%Y-%m')) OVER (PARTITION BY customer_unique_id)
              THEN 'New' ELSE 'Returning' END AS buyer_type
  FROM m WHERE order_purchase_timestamp IS NOT NULL AND customer_unique_id IS NOT NULL) GROUP BY 1, 2
