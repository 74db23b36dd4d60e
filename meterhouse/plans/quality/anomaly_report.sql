WITH bills AS ${latest_bills}
SELECT 'sector_typo' AS anomaly, count(*) AS affected_rows
FROM raw_tenants WHERE sektor_industri IN ('mnfktur', 'LOGISTIK ', 'elektronika')
UNION ALL SELECT 'missing_name', count(*) FROM raw_tenants WHERE nama_perusahaan IS NULL
UNION ALL SELECT 'repeated_trx_id', count(*) - count(DISTINCT trx_id) FROM raw_bills
UNION ALL SELECT 'negative_electricity', count(*) FROM bills WHERE pemakaian_listrik < 0
UNION ALL SELECT 'missing_electricity', count(*) FROM bills WHERE pemakaian_listrik IS NULL
UNION ALL SELECT 'missing_water', count(*) FROM bills WHERE pemakaian_air IS NULL
UNION ALL SELECT 'missing_service_charge', count(*) FROM bills WHERE service_charge_base IS NULL
UNION ALL SELECT 'capped_electricity', count(*) FROM bills
WHERE coalesce(abs(pemakaian_listrik), (SELECT median(abs(pemakaian_listrik)) FROM bills)) > 50000
