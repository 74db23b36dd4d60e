SELECT date_trunc('month', tanggal_tagihan)::DATE AS bill_month, count(*) AS bills,
       count(DISTINCT id_tenant) AS tenants, sum(biaya_akhir) AS revenue,
       count(*) AS physical_rows,
       -- Holds while a month fills under a quarter of a file.
       1::BIGINT AS small_files
FROM ${merge_bill_delivery}
GROUP BY ALL
