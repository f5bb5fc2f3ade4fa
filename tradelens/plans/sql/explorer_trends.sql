WITH grains AS (SELECT unnest(['day', 'week', 'month']) AS grain),
mp AS (
  SELECT grain, m.*, CASE grain WHEN 'day' THEN strftime(order_purchase_timestamp, '%Y-%m-%d')
                                WHEN 'week' THEN strftime(order_purchase_timestamp, '%G-%V')
                                ELSE strftime(order_purchase_timestamp, '%Y-%m') END AS period
  FROM m CROSS JOIN grains WHERE order_purchase_timestamp IS NOT NULL
)
SELECT 'category_gmv' AS measure, grain, period, series, sum(gmv) AS value
FROM (SELECT grain, period, unnest(category_set) AS series, coalesce(order_gmv, 0) AS gmv FROM mp) GROUP BY ALL
UNION ALL
SELECT 'orders', grain, period, series, CAST(count(*) AS DOUBLE)
FROM (SELECT grain, period, CASE WHEN period = min(period) OVER (PARTITION BY grain, customer_unique_id) THEN 'New' ELSE 'Returning' END AS series
      FROM mp WHERE customer_unique_id IS NOT NULL) GROUP BY ALL
UNION ALL
SELECT 'payments', grain, period, payment_type, CAST(count(*) AS DOUBLE)
FROM p JOIN mp ON p.order_id = mp.order_id WHERE payment_type <> 'not_defined' GROUP BY ALL
UNION ALL
SELECT 'review_score', grain, period, 'all', avg(review_score) FROM mp GROUP BY ALL
