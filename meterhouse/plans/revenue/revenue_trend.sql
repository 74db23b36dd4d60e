WITH months AS (
    SELECT bill_month, tahun_kuartal, count(*) AS bills, sum(biaya_akhir) AS revenue
    FROM ${wide_facts}
    GROUP BY ALL
)
SELECT m.*, sum(m.revenue) OVER (PARTITION BY m.tahun_kuartal) AS quarter_revenue,
       m.revenue::DOUBLE / nullif(p.revenue, 0) AS month_ratio,
       m.revenue::DOUBLE / nullif(y.revenue, 0) AS year_ratio
FROM months m
LEFT JOIN months p ON p.bill_month = m.bill_month - INTERVAL 1 MONTH
LEFT JOIN months y ON y.bill_month = m.bill_month - INTERVAL 1 YEAR
