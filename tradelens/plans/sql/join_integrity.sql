SELECT (SELECT count(*) FROM o) AS rows_before, (SELECT count(*) FROM m) AS rows_after,
       (SELECT count(DISTINCT order_id) FROM o) AS distinct_before, (SELECT count(DISTINCT order_id) FROM m) AS distinct_after,
       (SELECT count(*) FILTER (WHERE order_gmv IS NULL) FROM m) AS null_gmv,
       (SELECT count(*) FILTER (WHERE payment_total_value IS NULL) FROM m) AS null_payment_total,
       (SELECT count(*) FILTER (WHERE review_score IS NULL) FROM m) AS null_review_score
