SELECT bill_month, count(*) AS bills, count(DISTINCT id_tenant) AS tenants,
       count(DISTINCT id_properti) AS units, sum(biaya_akhir) AS revenue
FROM ${dated_facts}
GROUP BY ALL
