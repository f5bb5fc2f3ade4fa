WITH b AS (
  SELECT DISTINCT customer_unique_id, date_trunc('month', order_purchase_timestamp) AS mo
  FROM o JOIN c USING (customer_id) WHERE order_purchase_timestamp IS NOT NULL
),
f AS (SELECT customer_unique_id, min(mo) AS co FROM b GROUP BY 1),
n AS (SELECT co, count(*) AS size FROM f GROUP BY 1),
x AS (SELECT co, mo, count(*) AS back FROM b JOIN f USING (customer_unique_id) GROUP BY 1, 2)
SELECT strftime(n.co, '%Y-%m') AS cohort_month, strftime(k.mo, '%Y-%m') AS month,
       CAST(date_diff('month', n.co, k.mo) AS INTEGER) AS months_since, n.size AS cohort_size,
       coalesce(x.back, 0) AS returning_people, coalesce(x.back, 0) / n.size AS retention
FROM n JOIN (SELECT DISTINCT mo FROM b) k ON k.mo > n.co LEFT JOIN x ON x.co = n.co AND x.mo = k.mo
