WITH x AS (
  SELECT i.seller_id, i.order_id, coalesce(bool_or(o.order_delivered_carrier_date > i.shipping_limit_date), false) AS late
  FROM i JOIN o ON i.order_id = o.order_id WHERE i.seller_id IS NOT NULL GROUP BY 1, 2)
SELECT x.seller_id, count(*) AS order_count,
       avg(CAST(x.late AS INTEGER)) FILTER (WHERE o.order_delivered_carrier_date IS NOT NULL) AS late_dispatch_rate,
       avg(CAST(coalesce(o.order_delivered_customer_date > o.order_estimated_delivery_date, false) AS INTEGER))
         FILTER (WHERE o.order_delivered_customer_date IS NOT NULL) AS late_delivery_rate,
       avg(CAST(rr.review_score <= 3 AS INTEGER)) AS low_review_rate
FROM x JOIN o ON x.order_id = o.order_id LEFT JOIN rr ON x.order_id = rr.order_id
GROUP BY 1
