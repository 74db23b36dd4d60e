SELECT sektor_industri, asal_negara, tipe_unit, count(*) AS bills,
       count(DISTINCT id_tenant) AS tenants, sum(tagihan_listrik) AS electricity,
       sum(tagihan_air) AS water, sum(service_charge) AS service, sum(pajak_pju) AS tax,
       sum(biaya_akhir) AS revenue
FROM ${wide_facts}
GROUP BY CUBE (sektor_industri, asal_negara, tipe_unit)
HAVING bills > 0
