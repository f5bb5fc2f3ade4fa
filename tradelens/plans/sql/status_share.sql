SELECT order_status, count(*) AS order_count, round(100.0 * count(*) / sum(count(*)) OVER (), 1) AS pct
FROM m GROUP BY 1
