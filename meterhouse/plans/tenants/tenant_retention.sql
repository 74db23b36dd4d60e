WITH bills AS (
    SELECT *, min(tahun_kuartal) OVER tenant AS cohort,
           (tahun * 4 + quarter(bill_month) - min(tahun * 4 + quarter(bill_month)) OVER tenant)::INT
               AS quarters_since
    FROM ${wide_facts}
    WINDOW tenant AS (PARTITION BY id_tenant)
)
SELECT cohort, quarters_since, cohort_tenants, count(DISTINCT id_tenant) AS active_tenants,
       active_tenants / cohort_tenants AS retention, sum(biaya_akhir) AS revenue
FROM bills
JOIN (SELECT cohort, count(DISTINCT id_tenant) AS cohort_tenants FROM bills GROUP BY ALL)
    USING (cohort)
GROUP BY cohort, quarters_since, cohort_tenants
