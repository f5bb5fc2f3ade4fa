WITH ic AS (
  SELECT c.customer_unique_id, i.product_id, CAST(count(*) AS DOUBLE) AS implicit_rating
  FROM o JOIN c ON o.customer_id = c.customer_id JOIN i ON o.order_id = i.order_id
  WHERE o.order_status = 'delivered' GROUP BY 1, 2)
SELECT ic.customer_unique_id, CAST(row_number() OVER (PARTITION BY ic.customer_unique_id ORDER BY ic.implicit_rating DESC, ic.product_id) AS INTEGER) AS rank,
       ic.product_id, pr.product_id AS product_name, pr.product_category_name, ic.implicit_rating
FROM ic LEFT JOIN pr ON ic.product_id = pr.product_id
QUALIFY rank <= 50
