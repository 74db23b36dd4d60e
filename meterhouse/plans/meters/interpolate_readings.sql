WITH readings AS ${meter_readings}, known AS (FROM readings WHERE reading IS NOT NULL), gaps AS (
    FROM (SELECT id_properti, meter,
                 unnest(generate_series(min(bill_month), max(bill_month), INTERVAL 1 MONTH))::DATE
                     AS bill_month
          FROM readings
          GROUP BY id_properti, meter)
    ANTI JOIN known USING (id_properti, meter, bill_month)
)
SELECT g.*,
       CASE WHEN a.reading + b.reading IS NOT NULL THEN 'between'
            WHEN coalesce(a.reading, b.reading) IS NOT NULL THEN 'nearest' ELSE 'none' END AS basis,
       coalesce(a.reading + (b.reading - a.reading) * datediff('month', a.bill_month, g.bill_month)
                    / datediff('month', a.bill_month, b.bill_month),
                a.reading, b.reading) AS estimate
FROM gaps g
ASOF LEFT JOIN known a
    ON a.id_properti = g.id_properti AND a.meter = g.meter AND g.bill_month > a.bill_month
ASOF LEFT JOIN known b
    ON b.id_properti = g.id_properti AND b.meter = g.meter AND g.bill_month < b.bill_month
