WITH candidates(table_name, load_order, candidate_rows) AS (
    SELECT 'dim_time', 1, count(*) FROM (SELECT DISTINCT tanggal_tagihan FROM ${latest_bills})
    UNION ALL SELECT 'dim_tenant', 2, count(DISTINCT tenant_id) FROM raw_tenants
    UNION ALL SELECT 'dim_unit', 3, count(*) FROM property_units
    UNION ALL SELECT 'fact_bills', 4, count(DISTINCT trx_id) FROM raw_bills
), judged AS (
    SELECT *, min(CASE WHEN candidate_rows > size THEN load_order END) OVER () AS stop
    FROM candidates JOIN ${star_sizes} USING (table_name)
)
SELECT table_name, load_order, candidate_rows, candidate_rows - size AS bad_rows,
       CASE WHEN load_order = stop THEN 'failed' WHEN load_order > stop THEN 'skipped'
            ELSE 'passed' END AS status,
       stop IS NULL AS published
FROM judged
