SELECT customer_unique_id, product_id, rating FROM (
  SELECT c.customer_unique_id, i.product_id, count(*) + ln(1 + sum(i.price)) AS rating, sum(i.price) AS spend
  FROM o JOIN c ON o.customer_id = c.customer_id JOIN i ON o.order_id = i.order_id
  WHERE c.customer_unique_id IS NOT NULL AND i.product_id IS NOT NULL GROUP BY 1, 2)
WHERE spend IS NOT NULL AND rating IS NOT NULL AND rating > 0
