SELECT CASE WHEN n = 0 THEN '0' WHEN n <= 50 THEN '1-50' WHEN n <= 100 THEN '51-100' ELSE '>100' END AS length_bucket,
       count(*) AS review_count
FROM (SELECT length(lower(trim(regexp_replace(coalesce(review_comment_message, ''), '[ \t\r\n]+', ' ', 'g')))) AS n FROM r)
GROUP BY 1
