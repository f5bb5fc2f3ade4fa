SELECT count(*) AS total_orders,
       count(*) FILTER (WHERE order_approved_at < order_purchase_timestamp) AS approved_before_purchase,
       count(*) FILTER (WHERE order_delivered_carrier_date < order_purchase_timestamp) AS carrier_before_purchase,
       count(*) FILTER (WHERE order_delivered_customer_date < order_purchase_timestamp) AS delivered_before_purchase,
       count(*) FILTER (WHERE order_estimated_delivery_date < order_purchase_timestamp) AS estimated_before_purchase,
       count(*) FILTER (WHERE order_delivered_customer_date < order_delivered_carrier_date) AS delivered_before_carrier
FROM shop_orders
