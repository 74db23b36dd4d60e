WITH known AS (FROM ${meter_readings} WHERE reading IS NOT NULL)
SELECT id_properti, meter, r.bill_month, r.reading, median(h.reading) AS baseline,
       count(*)::INT AS history_months
FROM known r JOIN known h USING (id_properti, meter)
WHERE datediff('month', h.bill_month, r.bill_month) BETWEEN 1 AND 12
GROUP BY id_properti, meter, r.bill_month, r.reading
HAVING history_months >= 6 AND baseline > 0 AND round(r.reading - 2 * baseline, 7) > 0
