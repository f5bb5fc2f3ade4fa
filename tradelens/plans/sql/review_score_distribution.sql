SELECT grain, review_score, row_count,
       CASE WHEN review_score IS NOT NULL THEN 100.0 * row_count / sum(row_count) FILTER (WHERE review_score IS NOT NULL) OVER (PARTITION BY grain) END AS pct_of_scored
FROM (SELECT 'review' AS grain, review_score, count(*) AS row_count FROM r GROUP BY 2
      UNION ALL SELECT 'order', review_score, count(*) FROM m GROUP BY 2)
