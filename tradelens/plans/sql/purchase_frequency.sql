SELECT CASE WHEN n <= 1 THEN '1' WHEN n <= 3 THEN '2-3' WHEN n <= 5 THEN '4-5' ELSE '6+' END AS order_bucket,
       count(*) AS customer_count
FROM (SELECT customer_unique_id, count(*) AS n FROM m WHERE customer_unique_id IS NOT NULL GROUP BY 1) GROUP BY 1
