SELECT CAST(row_number() OVER (ORDER BY order_count DESC, category) AS INTEGER) AS rank, category, order_count FROM (
  SELECT category, count(*) AS order_count FROM (SELECT unnest(category_set) AS category FROM m) GROUP BY 1)
QUALIFY rank <= 10
