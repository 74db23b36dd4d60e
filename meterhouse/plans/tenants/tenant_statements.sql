SELECT *, sum(biaya_akhir) OVER (PARTITION BY id_tenant, year(bill_month) ORDER BY bill_month)
    AS year_to_date
FROM (SELECT id_tenant, bill_month, nama_perusahaan, count(*) AS bills,
             count(DISTINCT id_properti) AS units, sum(tagihan_listrik) AS tagihan_listrik,
             sum(tagihan_air) AS tagihan_air, sum(service_charge) AS service_charge,
             sum(pajak_pju) AS pajak_pju, sum(biaya_akhir) AS biaya_akhir
      FROM ${wide_facts}
      GROUP BY ALL)
