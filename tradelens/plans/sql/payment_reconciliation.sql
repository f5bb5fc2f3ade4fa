WITH x AS (
  SELECT o.order_id, o.order_status, ir.order_gmv, pyr.payment_total_value,
         round(pyr.payment_total_value - ir.order_gmv, 2) AS difference
  FROM o LEFT JOIN ir ON o.order_id = ir.order_id LEFT JOIN pyr ON o.order_id = pyr.order_id)
SELECT *, CASE WHEN order_gmv IS NULL THEN 'no_value' WHEN payment_total_value IS NULL THEN 'unpaid'
               WHEN difference = 0 THEN 'paid' WHEN difference < 0 THEN 'underpaid' ELSE 'overpaid' END AS payment_status
FROM x
