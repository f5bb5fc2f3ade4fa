WITH gv AS (SELECT order_gmv AS v FROM m WHERE order_gmv IS NOT NULL),
dv AS (SELECT CAST(date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE)) AS DOUBLE) AS v
      FROM m WHERE order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL),
spec AS (SELECT 'order_gmv' AS measure, 50 AS bins, (SELECT min(v) FROM gv) AS lo, (SELECT max(v) FROM gv) AS hi
         UNION ALL SELECT 'delivery_days', 40, (SELECT min(v) FROM dv), (SELECT max(v) FROM dv)),
vals AS (SELECT 'order_gmv' AS measure, v FROM gv UNION ALL SELECT 'delivery_days', v FROM dv),
binned AS (SELECT vals.measure, CASE WHEN spec.hi = spec.lo THEN 0
                  ELSE least(CAST(floor((v - spec.lo) / ((spec.hi - spec.lo) / spec.bins)) AS INTEGER), spec.bins - 1) END AS bin
           FROM vals JOIN spec ON vals.measure = spec.measure),
grid AS (SELECT spec.measure, CAST(b AS INTEGER) AS bin, spec.lo, spec.hi, spec.bins FROM spec, range(0, 50) r(b) WHERE b < spec.bins)
SELECT grid.measure, grid.bin, grid.lo + grid.bin * ((grid.hi - grid.lo) / grid.bins) AS bin_start,
       CASE WHEN grid.bin = grid.bins - 1 THEN grid.hi ELSE grid.lo + (grid.bin + 1) * ((grid.hi - grid.lo) / grid.bins) END AS bin_end,
       count(binned.bin) AS count
FROM grid LEFT JOIN binned ON grid.measure = binned.measure AND grid.bin = binned.bin
GROUP BY grid.measure, grid.bin, grid.lo, grid.hi, grid.bins
