SELECT CAST(row_number() OVER (ORDER BY order_purchase_timestamp DESC, order_id) AS INTEGER) AS rank, order_id,
       customer_unique_id, order_status, order_purchase_timestamp, customer_state, order_gmv
FROM m WHERE order_purchase_timestamp IS NOT NULL QUALIFY rank <= 2000
