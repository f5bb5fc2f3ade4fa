SELECT rule_name, table_name, violations, total_rows,
       CASE WHEN total_rows = 0 THEN 0.0 ELSE violations / total_rows END AS violation_ratio FROM (
  SELECT 'review_score_out_of_range' AS rule_name, 'order_reviews' AS table_name,
         count(*) FILTER (WHERE review_score < 1 OR review_score > 5) AS violations, count(*) AS total_rows FROM order_reviews
  UNION ALL SELECT 'freight_negative', 'order_items', count(*) FILTER (WHERE freight_value < 0), count(*) FROM order_items
  UNION ALL SELECT 'price_non_positive', 'order_items', count(*) FILTER (WHERE price <= 0), count(*) FROM order_items
  UNION ALL SELECT 'payment_value_non_positive', 'order_payments', count(*) FILTER (WHERE payment_value <= 0), count(*) FROM order_payments
  UNION ALL SELECT 'weight_non_positive', 'products', count(*) FILTER (WHERE product_weight_g <= 0), count(*) FROM products
  UNION ALL SELECT 'length_non_positive', 'products', count(*) FILTER (WHERE product_length_cm <= 0), count(*) FROM products
  UNION ALL SELECT 'height_non_positive', 'products', count(*) FILTER (WHERE product_height_cm <= 0), count(*) FROM products
  UNION ALL SELECT 'width_non_positive', 'products', count(*) FILTER (WHERE product_width_cm <= 0), count(*) FROM products)
