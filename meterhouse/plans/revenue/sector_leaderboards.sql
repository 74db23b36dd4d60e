WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY starts, sektor_industri
                                 ORDER BY revenue DESC, id_tenant) AS place
    FROM (SELECT tahun_kuartal, date_trunc('quarter', bill_month) AS starts, sektor_industri,
                 id_tenant, nama_perusahaan, sum(biaya_akhir) AS revenue
          FROM ${wide_facts}
          GROUP BY ALL)
)
SELECT r.tahun_kuartal, r.sektor_industri, r.place, r.id_tenant, r.nama_perusahaan, r.revenue,
       p.place AS previous_place
FROM ranked r
LEFT JOIN ranked p ON p.id_tenant = r.id_tenant AND p.starts = r.starts - INTERVAL 3 MONTH
WHERE r.place <= 10
