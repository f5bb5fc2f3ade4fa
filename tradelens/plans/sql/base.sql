o AS (
  SELECT order_id, customer_id, lower(trim(order_status)) AS order_status,
         timezone('UTC', order_purchase_timestamp) AS order_purchase_timestamp,
         timezone('UTC', order_approved_at) AS order_approved_at,
         timezone('UTC', order_delivered_carrier_date) AS order_delivered_carrier_date,
         timezone('UTC', order_delivered_customer_date) AS order_delivered_customer_date,
         timezone('UTC', order_estimated_delivery_date) AS order_estimated_delivery_date,
         coalesce(timezone('UTC', order_approved_at), timezone('UTC', order_purchase_timestamp)) AS order_approved_at_filled,
         CAST(order_approved_at IS NULL AS INTEGER) AS is_missing_approved,
         CAST(order_delivered_carrier_date IS NULL AS INTEGER) AS is_missing_carrier,
         CAST(order_delivered_customer_date IS NULL AS INTEGER) AS is_missing_delivered
  FROM shop_orders
),
c AS (
  SELECT DISTINCT customer_id, customer_unique_id, customer_zip_code_prefix,
         lower(trim(customer_city)) AS customer_city, upper(trim(customer_state)) AS customer_state
  FROM customers
),
s AS (
  SELECT DISTINCT seller_id, seller_zip_code_prefix, lower(trim(seller_city)) AS seller_city,
         upper(trim(seller_state)) AS seller_state
  FROM sellers
),
i AS (
  SELECT order_id, order_item_id, product_id, seller_id, timezone('UTC', shipping_limit_date) AS shipping_limit_date,
         CASE WHEN price <= 0 THEN NULL ELSE price END AS price,
         CASE WHEN freight_value < 0 THEN NULL ELSE freight_value END AS freight_value,
         CAST(coalesce(price <= 0, false) AS INTEGER) AS is_invalid_price,
         CAST(coalesce(freight_value < 0, false) AS INTEGER) AS is_invalid_freight
  FROM (SELECT DISTINCT * FROM order_items)
),
p AS (
  SELECT order_id, payment_sequential, payment_type, payment_installments,
         CASE WHEN payment_value <= 0 THEN NULL ELSE payment_value END AS payment_value,
         CAST(coalesce(payment_value <= 0, false) AS INTEGER) AS is_invalid_payment_value
  FROM (SELECT DISTINCT * FROM order_payments)
),
r_parsed AS (
  SELECT review_id, order_id,
         CASE WHEN review_score BETWEEN 1 AND 5 THEN review_score END AS review_score,
         review_comment_title, review_comment_message,
         try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S') AS review_creation_date,
         try_strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S') AS review_answer_timestamp,
         coalesce(review_comment_title, '') AS review_comment_title_filled,
         coalesce(review_comment_message, '') AS review_comment_message_filled,
         CAST(coalesce(NOT (review_score BETWEEN 1 AND 5), false) AS INTEGER) AS is_invalid_score,
         CAST(review_comment_title IS NULL AS INTEGER) AS is_missing_title,
         CAST(review_comment_message IS NULL AS INTEGER) AS is_missing_message
  FROM order_reviews
),
r AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY review_answer_timestamp DESC NULLS LAST,
           review_creation_date DESC NULLS LAST, order_id DESC, review_score DESC NULLS LAST,
           review_comment_title DESC NULLS LAST, review_comment_message DESC NULLS LAST) AS rn
    FROM r_parsed) WHERE rn = 1
),
tr AS (SELECT DISTINCT product_category_name, product_category_name_english FROM category_translation),
g AS (
  SELECT DISTINCT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng,
         lower(trim(geolocation_city)) AS geolocation_city, upper(trim(geolocation_state)) AS geolocation_state
  FROM geolocation
),
pr_raw AS (SELECT DISTINCT * FROM products),
pr AS (
  SELECT product_id, coalesce(product_category_name, 'unknown') AS product_category_name,
         CAST(product_category_name IS NULL AS INTEGER) AS is_missing_category,
         CASE WHEN product_weight_g > 0 THEN product_weight_g END AS w
  FROM pr_raw
),
ei AS (
  SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, i.freight_value,
         pr.product_category_name, tr.product_category_name_english,
         coalesce(tr.product_category_name_english, pr.product_category_name, 'unknown') AS product_category_name_enriched,
         coalesce(pr.w, (SELECT quantile_disc(w, 0.5) FROM pr)) AS product_weight_g_filled,
         CASE WHEN pr.product_id IS NULL THEN NULL ELSE coalesce(pr.w, (SELECT quantile_disc(w, 0.5) FROM pr)) END AS product_weight_g,
         s.seller_state
  FROM i LEFT JOIN pr ON i.product_id = pr.product_id
         LEFT JOIN tr ON pr.product_category_name = tr.product_category_name
         LEFT JOIN s ON i.seller_id = s.seller_id
),
ir AS (
  SELECT order_id, count(*) AS items_per_order, count(DISTINCT product_id) AS unique_products_per_order,
         count(DISTINCT seller_id) AS unique_sellers_per_order,
         count(DISTINCT product_category_name_enriched) AS unique_categories_per_order,
         sum(price) AS order_item_value, sum(freight_value) AS order_freight_value,
         sum(price) + sum(freight_value) AS order_gmv, avg(product_weight_g) AS avg_product_weight_g,
         list_sort(list_distinct(list(seller_state) FILTER (WHERE seller_state IS NOT NULL))) AS seller_state_set,
         list_sort(list_distinct(list(product_category_name_enriched))) AS category_set
  FROM ei GROUP BY order_id
),
pyr AS (
  SELECT order_id, sum(payment_value) AS payment_total_value, max(payment_installments) AS max_payment_installments,
         count(*) AS payment_record_count, list_sort(list_distinct(list(payment_type))) AS payment_type_set
  FROM p GROUP BY order_id
),
rr AS (
  SELECT order_id, max(review_score) AS review_score,
         max(CAST(review_comment_message IS NULL AS INTEGER)) AS review_comment_missing_any,
         max(CAST(length(lower(trim(regexp_replace(coalesce(review_comment_message, ''), '[ \t\r\n]+', ' ', 'g')))) > 0 AS INTEGER)) AS has_review_comment,
         coalesce(max(length(lower(trim(regexp_replace(coalesce(review_comment_message, ''), '[ \t\r\n]+', ' ', 'g'))))), 0) AS review_comment_length,
         max(review_creation_date) AS review_creation_date
  FROM r GROUP BY order_id
),
cc AS (
  SELECT geolocation_zip_code_prefix, geolocation_city, geolocation_state, avg(geolocation_lat) AS avg_lat,
         avg(geolocation_lng) AS avg_lng, count(*) AS geo_points
  FROM g GROUP BY ALL
),
cg AS (
  SELECT c.*, z.customer_zip_lat, z.customer_zip_lng
  FROM c LEFT JOIN (SELECT geolocation_zip_code_prefix, avg(avg_lat) AS customer_zip_lat, avg(avg_lng) AS customer_zip_lng
                    FROM cc GROUP BY 1) z ON c.customer_zip_code_prefix = z.geolocation_zip_code_prefix
),
m AS (
  SELECT o.order_id, o.customer_id, cg.customer_unique_id, o.order_status, o.order_purchase_timestamp,
         o.order_delivered_customer_date, o.order_estimated_delivery_date, cg.customer_zip_code_prefix,
         cg.customer_city, cg.customer_state, cg.customer_zip_lat, cg.customer_zip_lng,
         ir.items_per_order, ir.unique_products_per_order, ir.unique_categories_per_order, ir.order_item_value,
         ir.order_freight_value, ir.order_gmv, ir.avg_product_weight_g, ir.seller_state_set, ir.category_set,
         pyr.payment_total_value, pyr.max_payment_installments, pyr.payment_type_set, rr.review_score,
         rr.has_review_comment,
         CAST(coalesce(list_contains(ir.seller_state_set, cg.customer_state), false) AS INTEGER) AS same_state_any_seller_flag,
         CAST(rr.review_score IS NOT NULL AS INTEGER) AS order_has_review_flag,
         CAST(pyr.payment_total_value IS NOT NULL AS INTEGER) AS order_has_payment_flag
  FROM o LEFT JOIN cg ON o.customer_id = cg.customer_id
         LEFT JOIN ir ON o.order_id = ir.order_id
         LEFT JOIN pyr ON o.order_id = pyr.order_id
         LEFT JOIN rr ON o.order_id = rr.order_id
),
anchor AS (SELECT max(order_purchase_timestamp) AS t FROM o),
