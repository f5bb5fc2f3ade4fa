WITH cb AS (SELECT order_id, order_purchase_timestamp AS t FROM m WHERE review_score IS NOT NULL),
rb AS (SELECT order_id, order_purchase_timestamp AS t FROM m WHERE order_gmv IS NOT NULL),
both_sets AS (SELECT 'classification_base' AS dataset, * FROM cb UNION ALL SELECT 'regression_base', * FROM rb),
secs AS (SELECT dataset, order_id, epoch(t) AS s FROM both_sets),
cnt AS (SELECT dataset, count(s) AS n FROM secs GROUP BY 1),
cum AS (SELECT dataset, s, sum(c) OVER (PARTITION BY dataset ORDER BY s) AS k FROM
        (SELECT dataset, s, count(*) AS c FROM secs WHERE s IS NOT NULL GROUP BY 1, 2)),
cuts AS (SELECT cum.dataset,
                min(s) FILTER (WHERE k >= ceil(0.70 * n - 1e-9)) AS q70,
                min(s) FILTER (WHERE k >= ceil(0.85 * n - 1e-9)) AS q85
         FROM cum JOIN cnt ON cum.dataset = cnt.dataset GROUP BY 1)
SELECT secs.dataset, order_id,
       CASE WHEN s IS NULL OR s <= q70 THEN 'train' WHEN s <= q85 THEN 'val' ELSE 'test' END AS split
FROM secs JOIN cuts ON secs.dataset = cuts.dataset
