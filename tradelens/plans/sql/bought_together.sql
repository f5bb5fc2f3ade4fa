SELECT product_id, CAST(rank AS INTEGER) AS rank, other_product_id, shared_baskets FROM (
  SELECT a.product_id, b.product_id AS other_product_id, count(*) AS shared_baskets,
         row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id) AS rank
  FROM (SELECT DISTINCT order_id, product_id FROM i WHERE product_id IS NOT NULL) a
  JOIN (SELECT DISTINCT order_id, product_id FROM i WHERE product_id IS NOT NULL) b
    ON a.order_id = b.order_id AND a.product_id <> b.product_id
  GROUP BY 1, 2) WHERE rank <= 10
