SELECT product_id, product_category_name_enriched, count(DISTINCT order_id) AS order_count, count(*) AS items_sold,
       sum(price) AS revenue, avg(price) AS avg_price
FROM ei GROUP BY 1, 2
