SELECT *, tenants / sum(tenants) OVER (PARTITION BY tahun) AS tenant_share,
       revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY tahun), 0) AS revenue_share
FROM (SELECT tahun, asal_negara, count(DISTINCT id_tenant) AS tenants, sum(biaya_akhir) AS revenue
      FROM ${wide_facts}
      GROUP BY ALL)
