SELECT grain, period, count(*) AS order_count, sum(coalesce(order_gmv, 0)) AS gmv FROM (
  SELECT 'day' AS grain, strftime(order_purchase_timestamp, '%Y-%m-%d') AS period, order_gmv FROM m WHERE order_purchase_timestamp IS NOT NULL
  UNION ALL
  SELECT 'week', CAST(isoyear(order_purchase_timestamp) AS VARCHAR) || '-' || lpad(CAST(week(order_purchase_timestamp) AS VARCHAR), 2, '0'), order_gmv
  FROM m WHERE order_purchase_timestamp IS NOT NULL
  UNION ALL
  SELECT 'month', strftime(order_purchase_timestamp, '%Y-%m'), order_gmv FROM m WHERE order_purchase_timestamp IS NOT NULL)
GROUP BY 1, 2
