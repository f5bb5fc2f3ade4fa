SELECT table_name, column_name, row_count, distinct_values, null_count,
       distinct_values = row_count AND null_count = 0 AS is_strong_key FROM (
  SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, count(*) AS row_count,
         count(DISTINCT order_id) + CAST(count(*) > count(order_id) AS INTEGER) AS distinct_values, count(*) - count(order_id) AS null_count FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'customer_id', count(*), count(DISTINCT customer_id) + CAST(count(*) > count(customer_id) AS INTEGER), count(*) - count(customer_id) FROM shop_orders
  UNION ALL SELECT 'customers', 'customer_id', count(*), count(DISTINCT customer_id) + CAST(count(*) > count(customer_id) AS INTEGER), count(*) - count(customer_id) FROM customers
  UNION ALL SELECT 'customers', 'customer_unique_id', count(*), count(DISTINCT customer_unique_id) + CAST(count(*) > count(customer_unique_id) AS INTEGER), count(*) - count(customer_unique_id) FROM customers
  UNION ALL SELECT 'customers', 'customer_zip_code_prefix', count(*), count(DISTINCT customer_zip_code_prefix) + CAST(count(*) > count(customer_zip_code_prefix) AS INTEGER), count(*) - count(customer_zip_code_prefix) FROM customers
  UNION ALL SELECT 'order_items', 'order_id', count(*), count(DISTINCT order_id) + CAST(count(*) > count(order_id) AS INTEGER), count(*) - count(order_id) FROM order_items
  UNION ALL SELECT 'order_items', 'order_item_id', count(*), count(DISTINCT order_item_id) + CAST(count(*) > count(order_item_id) AS INTEGER), count(*) - count(order_item_id) FROM order_items
  UNION ALL SELECT 'order_items', 'product_id', count(*), count(DISTINCT product_id) + CAST(count(*) > count(product_id) AS INTEGER), count(*) - count(product_id) FROM order_items
  UNION ALL SELECT 'order_items', 'seller_id', count(*), count(DISTINCT seller_id) + CAST(count(*) > count(seller_id) AS INTEGER), count(*) - count(seller_id) FROM order_items
  UNION ALL SELECT 'order_payments', 'order_id', count(*), count(DISTINCT order_id) + CAST(count(*) > count(order_id) AS INTEGER), count(*) - count(order_id) FROM order_payments
  UNION ALL SELECT 'order_reviews', 'review_id', count(*), count(DISTINCT review_id) + CAST(count(*) > count(review_id) AS INTEGER), count(*) - count(review_id) FROM order_reviews
  UNION ALL SELECT 'order_reviews', 'order_id', count(*), count(DISTINCT order_id) + CAST(count(*) > count(order_id) AS INTEGER), count(*) - count(order_id) FROM order_reviews
  UNION ALL SELECT 'products', 'product_id', count(*), count(DISTINCT product_id) + CAST(count(*) > count(product_id) AS INTEGER), count(*) - count(product_id) FROM products
  UNION ALL SELECT 'sellers', 'seller_id', count(*), count(DISTINCT seller_id) + CAST(count(*) > count(seller_id) AS INTEGER), count(*) - count(seller_id) FROM sellers
  UNION ALL SELECT 'sellers', 'seller_zip_code_prefix', count(*), count(DISTINCT seller_zip_code_prefix) + CAST(count(*) > count(seller_zip_code_prefix) AS INTEGER), count(*) - count(seller_zip_code_prefix) FROM sellers
  UNION ALL SELECT 'geolocation', 'geolocation_zip_code_prefix', count(*), count(DISTINCT geolocation_zip_code_prefix) + CAST(count(*) > count(geolocation_zip_code_prefix) AS INTEGER), count(*) - count(geolocation_zip_code_prefix) FROM geolocation)
