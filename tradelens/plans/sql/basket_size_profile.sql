SELECT CAST(n AS INTEGER) AS basket_size, count(*) AS basket_count FROM (
  SELECT order_id, count(DISTINCT product_id) AS n FROM i WHERE product_id IS NOT NULL GROUP BY 1) WHERE n >= 2 GROUP BY 1
