WITH ic AS (
  SELECT c.customer_unique_id, i.product_id, CAST(count(*) AS DOUBLE) AS rating
  FROM o JOIN c ON o.customer_id = c.customer_id JOIN i ON o.order_id = i.order_id
  WHERE o.order_status = 'delivered' GROUP BY 1, 2)
SELECT customer_unique_id, product_id,
       CAST(dense_rank() OVER (ORDER BY customer_unique_id COLLATE "C") - 1 AS INTEGER) AS user_idx,
       CAST(dense_rank() OVER (ORDER BY product_id COLLATE "C") - 1 AS INTEGER) AS item_idx, rating
FROM ic
