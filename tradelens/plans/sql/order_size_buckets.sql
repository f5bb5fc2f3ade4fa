SELECT CASE WHEN items_per_order <= 1 THEN '1' WHEN items_per_order <= 3 THEN '2-3'
            WHEN items_per_order <= 5 THEN '4-5' ELSE '6+' END AS size_bucket, count(*) AS order_count
FROM ir GROUP BY 1
