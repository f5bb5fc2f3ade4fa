SELECT 'state' AS facet, value FROM (SELECT DISTINCT customer_state AS value FROM m WHERE customer_state IS NOT NULL)
UNION ALL
SELECT 'city', value FROM (SELECT DISTINCT customer_city AS value FROM m WHERE customer_city IS NOT NULL ORDER BY value COLLATE "C" LIMIT 1000)
UNION ALL
SELECT 'payment_type', value FROM (SELECT DISTINCT unnest(payment_type_set) AS value FROM m)
UNION ALL
SELECT 'category', value FROM (SELECT DISTINCT value FROM (SELECT unnest(category_set) AS value FROM m) ORDER BY value COLLATE "C" LIMIT 300)
