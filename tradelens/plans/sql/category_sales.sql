SELECT product_category_name_enriched, count(*) AS items_sold, count(DISTINCT order_id) AS order_count,
       sum(price) AS revenue
FROM ei WHERE order_id IN (SELECT order_id FROM o WHERE order_status = 'delivered') GROUP BY 1
