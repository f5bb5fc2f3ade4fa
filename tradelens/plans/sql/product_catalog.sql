SELECT pr.product_id, pr.product_id AS product_name, pr.product_category_name, (2 * sum(CAST(round(i.price * 100) AS BIGINT)) + count(i.price)) // (2 * count(i.price)) / 100.0 AS avg_price
FROM pr LEFT JOIN i ON pr.product_id = i.product_id GROUP BY 1, 2, 3
