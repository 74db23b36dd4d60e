WITH readings AS (
    SELECT *, max(bill_month) OVER (PARTITION BY id_properti) AS newest FROM ${meter_readings}
), faults AS (
    SELECT *, datediff('month', newest, bill_month)
              - row_number() OVER (PARTITION BY id_properti, meter ORDER BY bill_month) AS run
    FROM readings
    WHERE reading IS NULL
)
SELECT id_properti, meter, min(bill_month) AS first_month, max(bill_month) AS last_month,
       count(*)::INT AS run_months, last_month = max(newest) AS ongoing
FROM faults
GROUP BY id_properti, meter, run
HAVING run_months >= 2
