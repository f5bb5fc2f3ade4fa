WITH cats AS (SELECT category, count(*) AS order_count, avg(order_gmv) AS avg_gmv
              FROM (SELECT unnest(category_set) AS category, order_gmv FROM m) GROUP BY 1)
SELECT * FROM (
  SELECT 'top' AS side, CAST(row_number() OVER (ORDER BY order_count DESC, category) AS INTEGER) AS rank, category, order_count, avg_gmv FROM cats
  UNION ALL
  SELECT 'bottom', CAST(row_number() OVER (ORDER BY order_count, category) AS INTEGER), category, order_count, avg_gmv FROM cats)
WHERE rank <= 10
