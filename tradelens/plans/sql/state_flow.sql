SELECT customer_state, seller_state, count(DISTINCT order_id) AS order_count FROM (
  SELECT o.order_id, c.customer_state, s.seller_state
  FROM o LEFT JOIN c ON o.customer_id = c.customer_id LEFT JOIN i ON o.order_id = i.order_id
       LEFT JOIN s ON i.seller_id = s.seller_id) GROUP BY 1, 2
