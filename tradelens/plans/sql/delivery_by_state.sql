WITH d AS (
  SELECT customer_state, date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE)) AS d
  FROM m WHERE customer_state IS NOT NULL),
v AS (SELECT * FROM d WHERE d IS NOT NULL AND d >= 0),
q AS (SELECT customer_state, count(*) AS order_count, quantile_cont(d, 0.25) AS q1, quantile_cont(d, 0.5) AS median,
             quantile_cont(d, 0.75) AS q3 FROM v GROUP BY 1)
SELECT q.customer_state, q.order_count, q.q1, q.median, q.q3,
       CAST(min(v.d) FILTER (WHERE v.d >= q.q1 - 1.5 * (q.q3 - q.q1)) AS INTEGER) AS lower_whisker,
       CAST(max(v.d) FILTER (WHERE v.d <= q.q3 + 1.5 * (q.q3 - q.q1)) AS INTEGER) AS upper_whisker,
       count(*) FILTER (WHERE v.d < q.q1 - 1.5 * (q.q3 - q.q1) OR v.d > q.q3 + 1.5 * (q.q3 - q.q1)) AS outlier_count
FROM q JOIN v ON q.customer_state = v.customer_state
GROUP BY q.customer_state, q.order_count, q.q1, q.median, q.q3
