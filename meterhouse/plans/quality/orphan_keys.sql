WITH bills AS ${latest_bills}, orphans AS (
    SELECT 'id_tenant' AS column_name, id_tenant AS missing_id, tanggal_tagihan,
           id_tenant IN (SELECT tenant_id FROM raw_tenants) AS landed
    FROM bills ANTI JOIN ${dim_tenant} USING (id_tenant)
    UNION ALL
    SELECT 'id_properti', id_properti, tanggal_tagihan,
           id_properti IN (SELECT id_properti FROM property_units)
    FROM bills ANTI JOIN ${dim_unit} USING (id_properti)
)
SELECT column_name, missing_id, if(landed, 'rejected', 'unknown') AS cause, count(*) AS bills,
       min(tanggal_tagihan) AS first_date, max(tanggal_tagihan) AS last_date
FROM orphans
WHERE missing_id IS NOT NULL
GROUP BY ALL
