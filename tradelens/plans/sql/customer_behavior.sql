SELECT a.customer_unique_id, a.avg_item_value_per_order, a.avg_freight_per_order, coalesce(b.n, 0) AS category_diversity
FROM (SELECT customer_unique_id, avg(order_item_value) AS avg_item_value_per_order,
             avg(order_freight_value) AS avg_freight_per_order FROM m WHERE customer_unique_id IS NOT NULL GROUP BY 1) a
LEFT JOIN (SELECT customer_unique_id, count(DISTINCT cat) AS n FROM
             (SELECT customer_unique_id, unnest(category_set) AS cat FROM m WHERE customer_unique_id IS NOT NULL) GROUP BY 1) b
ON a.customer_unique_id = b.customer_unique_id
