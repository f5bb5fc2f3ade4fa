WITH v AS (
  SELECT * FROM (
    SELECT seller_state, date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE)) AS d,
           order_delivered_customer_date > order_estimated_delivery_date AS late
    FROM (SELECT DISTINCT i.order_id, s.seller_state FROM i JOIN s ON i.seller_id = s.seller_id) x JOIN o ON x.order_id = o.order_id
    WHERE seller_state IS NOT NULL)
  WHERE d >= 0),
q AS (SELECT seller_state, count(*) AS order_count, quantile_cont(d, 0.25) AS q1, quantile_cont(d, 0.5) AS median,
             quantile_cont(d, 0.75) AS q3 FROM v GROUP BY 1)
SELECT q.seller_state, q.order_count, q.q1, q.median, q.q3,
       CAST(min(v.d) FILTER (WHERE v.d >= q.q1 - 1.5 * (q.q3 - q.q1)) AS INTEGER) AS lower_whisker,
       CAST(max(v.d) FILTER (WHERE v.d <= q.q3 + 1.5 * (q.q3 - q.q1)) AS INTEGER) AS upper_whisker,
       count(*) FILTER (WHERE v.d < q.q1 - 1.5 * (q.q3 - q.q1) OR v.d > q.q3 + 1.5 * (q.q3 - q.q1)) AS outlier_count,
       count(*) FILTER (WHERE v.late) AS late_order_count
FROM q JOIN v ON q.seller_state = v.seller_state
GROUP BY q.seller_state, q.order_count, q.q1, q.median, q.q3
