WITH cb AS (SELECT *, epoch(order_purchase_timestamp) AS sec FROM m WHERE review_score IS NOT NULL),
q AS (SELECT quantile_disc(sec, 0.70) AS q70, quantile_disc(sec, 0.85) AS q85 FROM cb),
sp AS (SELECT cb.*, CASE WHEN sec IS NULL OR sec <= q70 THEN 'train' WHEN sec <= q85 THEN 'val' ELSE 'test' END AS split FROM cb, q),
wide AS (
    SELECT split, CAST(items_per_order AS DOUBLE) AS items_per_order, CAST(unique_products_per_order AS DOUBLE) AS unique_products_per_order,
           CAST(unique_categories_per_order AS DOUBLE) AS unique_categories_per_order,
           CAST(max_payment_installments AS DOUBLE) AS max_payment_installments,
           CAST(same_state_any_seller_flag AS DOUBLE) AS same_state_any_seller_flag, round(order_gmv, 2) AS order_gmv,
           CAST(review_score <= 3 AS DOUBLE) AS is_low_review
    FROM sp
),
num AS (SELECT * FROM wide UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE split)))),
later AS (SELECT unnest(['val', 'test']) AS part),
size AS (SELECT feature, split, count(*) AS n, count(x) AS k FROM num GROUP BY ALL),
pts AS (SELECT feature, part, x, sum(CAST(split = 'train' AS INTEGER)) AS a, sum(CAST(split = part AS INTEGER)) AS b
        FROM num, later WHERE x IS NOT NULL GROUP BY ALL),
cum AS (SELECT feature, part, sum(a) OVER w AS a, sum(b) OVER w AS b FROM pts WINDOW w AS (PARTITION BY feature, part ORDER BY x)),
st AS (SELECT part, customer_state, count(*) FILTER (WHERE split = 'train') AS a, count(*) FILTER (WHERE split = part) AS b
       FROM sp, later WHERE customer_state IS NOT NULL GROUP BY ALL),
stn AS (SELECT split, count(*) AS n, count(customer_state) AS k FROM sp GROUP BY ALL)
SELECT cum.feature, part AS split, any_value(1 - t.k / t.n) AS train_null_share, any_value(1 - l.k / l.n) AS null_share,
       max(abs(a / t.k - b / l.k)) AS drift
FROM cum JOIN size t ON t.feature = cum.feature AND t.split = 'train' JOIN size l ON l.feature = cum.feature AND l.split = part
GROUP BY ALL
UNION ALL
SELECT 'customer_state', part, any_value(1 - t.k / t.n), any_value(1 - l.k / l.n), sum(abs(a / t.k - b / l.k)) / 2
FROM st JOIN stn t ON t.split = 'train' JOIN stn l ON l.split = part GROUP BY part
