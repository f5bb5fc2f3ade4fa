SELECT t AS payment_type, count(*) AS order_count FROM (SELECT unnest(payment_type_set) AS t FROM m) GROUP BY 1
