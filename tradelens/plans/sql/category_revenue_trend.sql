SELECT month, category, sum(gmv) AS gmv, count(*) AS order_count FROM (
  SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month, unnest(category_set) AS category,
         coalesce(order_gmv, 0) AS gmv
  FROM m WHERE order_purchase_timestamp IS NOT NULL) GROUP BY 1, 2
