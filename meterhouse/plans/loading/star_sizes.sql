SELECT 'fact_bills' AS table_name, count(*) AS size, coalesce(sum(biaya_akhir), 0) AS revenue
FROM ${dated_facts}
UNION ALL SELECT 'dim_time', count(*), NULL FROM ${dim_time}
UNION ALL SELECT 'dim_tenant', count(*), NULL FROM ${dim_tenant}
UNION ALL SELECT 'dim_unit', count(*), NULL FROM ${dim_unit}
