WITH ids AS (SELECT DISTINCT input_id FROM (SELECT customer_id AS input_id FROM customers UNION ALL
                                            SELECT customer_unique_id FROM customers) WHERE input_id IS NOT NULL),
persons AS (SELECT DISTINCT c.customer_unique_id
            FROM o JOIN c ON o.customer_id = c.customer_id JOIN i ON o.order_id = i.order_id WHERE o.order_status = 'delivered')
SELECT ids.input_id, coalesce(p.customer_unique_id, c.customer_unique_id) AS customer_unique_id
FROM ids LEFT JOIN persons p ON trim(ids.input_id) = p.customer_unique_id
         LEFT JOIN c ON trim(ids.input_id) = c.customer_id
