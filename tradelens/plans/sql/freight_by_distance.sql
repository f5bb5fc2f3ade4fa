WITH zp AS (SELECT geolocation_zip_code_prefix AS zip, avg(avg_lat) AS lat, avg(avg_lng) AS lng FROM cc GROUP BY 1),
ln AS (
  SELECT i.freight_value, o.order_purchase_timestamp AS t0, o.order_delivered_customer_date AS t1,
         radians(zp.lat) AS a1, radians(zp.lng) AS b1, radians(cg.customer_zip_lat) AS a2, radians(cg.customer_zip_lng) AS b2
  FROM i LEFT JOIN o ON i.order_id = o.order_id LEFT JOIN cg ON o.customer_id = cg.customer_id
         LEFT JOIN s ON i.seller_id = s.seller_id LEFT JOIN zp ON s.seller_zip_code_prefix = zp.zip
)
SELECT CAST(floor(2 * 6371 * asin(sqrt(sin((a1 - a2) / 2) ** 2 + cos(a1) * cos(a2) * sin((b1 - b2) / 2) ** 2)) / 250) * 250 AS INTEGER)
         AS distance_from_km,
       count(*) AS line_count, avg(freight_value) AS avg_freight_value,
       avg((epoch_us(t1) - epoch_us(t0)) / 86400000000.0) AS avg_delivery_days
FROM ln GROUP BY 1
