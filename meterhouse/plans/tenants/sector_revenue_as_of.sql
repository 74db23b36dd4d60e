SELECT tahun, h.sektor_industri AS sector_then, f.sektor_industri AS sector_now,
       count(*) AS bills, count(DISTINCT id_tenant) AS tenants, sum(biaya_akhir) AS revenue
FROM ${wide_facts} f JOIN ${tenant_history} h USING (id_tenant)
WHERE (version_no = 1 OR valid_from <= tanggal_tagihan)
  AND (valid_to IS NULL OR tanggal_tagihan < valid_to)
GROUP BY ALL
