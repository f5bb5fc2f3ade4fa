SELECT 'shop_orders' AS table_name, count(*) AS row_count, 8 AS column_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS duplicate_rows,
       coalesce(sum((order_id IS NULL)::BIGINT + (customer_id IS NULL)::BIGINT + (order_status IS NULL)::BIGINT + (order_purchase_timestamp IS NULL)::BIGINT + (order_approved_at IS NULL)::BIGINT + (order_delivered_carrier_date IS NULL)::BIGINT + (order_delivered_customer_date IS NULL)::BIGINT + (order_estimated_delivery_date IS NULL)::BIGINT), 0) AS null_cells
FROM shop_orders
UNION ALL
SELECT 'customers' AS table_name, count(*) AS row_count, 5 AS column_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS duplicate_rows,
       coalesce(sum((customer_id IS NULL)::BIGINT + (customer_unique_id IS NULL)::BIGINT + (customer_zip_code_prefix IS NULL)::BIGINT + (customer_city IS NULL)::BIGINT + (customer_state IS NULL)::BIGINT), 0) AS null_cells
FROM customers
UNION ALL
SELECT 'order_items' AS table_name, count(*) AS row_count, 7 AS column_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) AS duplicate_rows,
       coalesce(sum((order_id IS NULL)::BIGINT + (order_item_id IS NULL)::BIGINT + (product_id IS NULL)::BIGINT + (seller_id IS NULL)::BIGINT + (shipping_limit_date IS NULL)::BIGINT + (price IS NULL)::BIGINT + (freight_value IS NULL)::BIGINT), 0) AS null_cells
FROM order_items
UNION ALL
SELECT 'order_payments' AS table_name, count(*) AS row_count, 5 AS column_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments)) AS duplicate_rows,
       coalesce(sum((order_id IS NULL)::BIGINT + (payment_sequential IS NULL)::BIGINT + (payment_type IS NULL)::BIGINT + (payment_installments IS NULL)::BIGINT + (payment_value IS NULL)::BIGINT), 0) AS null_cells
FROM order_payments
UNION ALL
SELECT 'order_reviews' AS table_name, count(*) AS row_count, 7 AS column_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews)) AS duplicate_rows,
       coalesce(sum((review_id IS NULL)::BIGINT + (order_id IS NULL)::BIGINT + (review_score IS NULL)::BIGINT + (review_comment_title IS NULL)::BIGINT + (review_comment_message IS NULL)::BIGINT + (review_creation_date IS NULL)::BIGINT + (review_answer_timestamp IS NULL)::BIGINT), 0) AS null_cells
FROM order_reviews
UNION ALL
SELECT 'products' AS table_name, count(*) AS row_count, 9 AS column_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) AS duplicate_rows,
       coalesce(sum((product_id IS NULL)::BIGINT + (product_category_name IS NULL)::BIGINT + (product_name_lenght IS NULL)::BIGINT + (product_description_lenght IS NULL)::BIGINT + (product_photos_qty IS NULL)::BIGINT + (product_weight_g IS NULL)::BIGINT + (product_length_cm IS NULL)::BIGINT + (product_height_cm IS NULL)::BIGINT + (product_width_cm IS NULL)::BIGINT), 0) AS null_cells
FROM products
UNION ALL
SELECT 'sellers' AS table_name, count(*) AS row_count, 4 AS column_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM sellers)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sellers)) AS duplicate_rows,
       coalesce(sum((seller_id IS NULL)::BIGINT + (seller_zip_code_prefix IS NULL)::BIGINT + (seller_city IS NULL)::BIGINT + (seller_state IS NULL)::BIGINT), 0) AS null_cells
FROM sellers
UNION ALL
SELECT 'geolocation' AS table_name, count(*) AS row_count, 5 AS column_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM geolocation)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM geolocation)) AS duplicate_rows,
       coalesce(sum((geolocation_zip_code_prefix IS NULL)::BIGINT + (geolocation_lat IS NULL)::BIGINT + (geolocation_lng IS NULL)::BIGINT + (geolocation_city IS NULL)::BIGINT + (geolocation_state IS NULL)::BIGINT), 0) AS null_cells
FROM geolocation
UNION ALL
SELECT 'category_translation' AS table_name, count(*) AS row_count, 2 AS column_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM category_translation)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM category_translation)) AS duplicate_rows,
       coalesce(sum((product_category_name IS NULL)::BIGINT + (product_category_name_english IS NULL)::BIGINT), 0) AS null_cells
FROM category_translation
