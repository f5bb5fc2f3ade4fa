SELECT reg.seller_state, reg.registered_sellers, coalesce(act.active_sellers, 0) AS active_sellers,
       coalesce(act.revenue, 0) AS revenue
FROM (SELECT seller_state, count(DISTINCT seller_id) AS registered_sellers FROM s GROUP BY 1) reg
LEFT JOIN (SELECT seller_state, count(DISTINCT seller_id) AS active_sellers, sum(price) AS revenue
           FROM ei WHERE seller_state IS NOT NULL GROUP BY 1) act ON reg.seller_state = act.seller_state
