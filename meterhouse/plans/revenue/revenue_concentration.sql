SELECT *, row_number() OVER ranking AS place, sum(revenue) OVER ranking AS running_revenue,
       running_revenue::DOUBLE / nullif(sum(revenue) OVER (), 0) AS running_share
FROM (SELECT id_tenant, sum(biaya_akhir) AS revenue FROM ${dated_facts} GROUP BY ALL)
WINDOW ranking AS (ORDER BY revenue DESC, id_tenant)
