SELECT 'shop_orders.customer_id->customers.customer_id' AS relation,
       (SELECT count(*) FROM shop_orders) AS left_rows, (SELECT count(DISTINCT customer_id) + max(CAST(customer_id IS NULL AS INT)) FROM shop_orders) AS left_distinct_keys,
       (SELECT count(*) FROM customers) AS right_rows, (SELECT count(DISTINCT customer_id) + max(CAST(customer_id IS NULL AS INT)) FROM customers) AS right_distinct_keys
UNION ALL SELECT 'order_items.order_id->shop_orders.order_id',
       (SELECT count(*) FROM order_items), (SELECT count(DISTINCT order_id) + max(CAST(order_id IS NULL AS INT)) FROM order_items),
       (SELECT count(*) FROM shop_orders), (SELECT count(DISTINCT order_id) + max(CAST(order_id IS NULL AS INT)) FROM shop_orders)
UNION ALL SELECT 'order_payments.order_id->shop_orders.order_id',
       (SELECT count(*) FROM order_payments), (SELECT count(DISTINCT order_id) + max(CAST(order_id IS NULL AS INT)) FROM order_payments),
       (SELECT count(*) FROM shop_orders), (SELECT count(DISTINCT order_id) + max(CAST(order_id IS NULL AS INT)) FROM shop_orders)
UNION ALL SELECT 'order_reviews.order_id->shop_orders.order_id',
       (SELECT count(*) FROM order_reviews), (SELECT count(DISTINCT order_id) + max(CAST(order_id IS NULL AS INT)) FROM order_reviews),
       (SELECT count(*) FROM shop_orders), (SELECT count(DISTINCT order_id) + max(CAST(order_id IS NULL AS INT)) FROM shop_orders)
UNION ALL SELECT 'order_items.product_id->products.product_id',
       (SELECT count(*) FROM order_items), (SELECT count(DISTINCT product_id) + max(CAST(product_id IS NULL AS INT)) FROM order_items),
       (SELECT count(*) FROM products), (SELECT count(DISTINCT product_id) + max(CAST(product_id IS NULL AS INT)) FROM products)
UNION ALL SELECT 'order_items.seller_id->sellers.seller_id',
       (SELECT count(*) FROM order_items), (SELECT count(DISTINCT seller_id) + max(CAST(seller_id IS NULL AS INT)) FROM order_items),
       (SELECT count(*) FROM sellers), (SELECT count(DISTINCT seller_id) + max(CAST(seller_id IS NULL AS INT)) FROM sellers)
UNION ALL SELECT 'products.product_category_name->category_translation.product_category_name',
       (SELECT count(*) FROM products), (SELECT count(DISTINCT product_category_name) + max(CAST(product_category_name IS NULL AS INT)) FROM products),
       (SELECT count(*) FROM category_translation), (SELECT count(DISTINCT product_category_name) + max(CAST(product_category_name IS NULL AS INT)) FROM category_translation)
UNION ALL SELECT 'customers.customer_zip_code_prefix->geolocation.geolocation_zip_code_prefix',
       (SELECT count(*) FROM customers), (SELECT count(DISTINCT customer_zip_code_prefix) + max(CAST(customer_zip_code_prefix IS NULL AS INT)) FROM customers),
       (SELECT count(*) FROM geolocation), (SELECT count(DISTINCT geolocation_zip_code_prefix) + max(CAST(geolocation_zip_code_prefix IS NULL AS INT)) FROM geolocation)
UNION ALL SELECT 'sellers.seller_zip_code_prefix->geolocation.geolocation_zip_code_prefix',
       (SELECT count(*) FROM sellers), (SELECT count(DISTINCT seller_zip_code_prefix) + max(CAST(seller_zip_code_prefix IS NULL AS INT)) FROM sellers),
       (SELECT count(*) FROM geolocation), (SELECT count(DISTINCT geolocation_zip_code_prefix) + max(CAST(geolocation_zip_code_prefix IS NULL AS INT)) FROM geolocation)
