SELECT ei.seller_id, ei.seller_state, count(DISTINCT ei.order_id) AS order_count, sum(ei.price) AS revenue,
       avg(ei.freight_value) AS avg_freight,
       avg(CASE WHEN c.customer_state = ei.seller_state THEN 1.0 ELSE 0.0 END) AS same_state_ratio
FROM ei LEFT JOIN o ON ei.order_id = o.order_id LEFT JOIN c ON o.customer_id = c.customer_id
GROUP BY 1, 2
