WITH bills AS ${latest_bills}, priced AS ${priced_bills}, cells AS (
    SELECT trx_id, src_pos,
           unnest(['pemakaian_listrik', 'tagihan_listrik', 'pemakaian_air', 'tagihan_air',
                   'service_charge', 'pajak_pju', 'biaya_akhir']) AS column_name,
           unnest([pemakaian_listrik, tagihan_listrik, pemakaian_air, tagihan_air,
                   service_charge, pajak_pju, biaya_akhir]) AS amount,
           unnest([no_kwh, no_kwh, no_water, no_water,
                   no_service, no_kwh, no_kwh OR no_water OR no_service]) AS absent
    FROM priced
)
SELECT trx_id, column_name, if(absent, 'not_null', 'range') AS rule_name, src_pos
FROM cells WHERE amount IS NULL
UNION ALL SELECT trx_id, 'pemakaian_air', 'non_negative', src_pos FROM priced WHERE negative_water
UNION ALL SELECT trx_id, 'id_waktu', 'not_null', src_pos FROM bills WHERE tanggal_tagihan IS NULL
UNION ALL SELECT trx_id, 'id_tenant', if(id_tenant IS NULL, 'not_null', 'foreign_key'), src_pos
FROM bills ANTI JOIN ${dim_tenant} USING (id_tenant)
UNION ALL SELECT trx_id, 'id_properti', if(id_properti IS NULL, 'not_null', 'foreign_key'), src_pos
FROM bills ANTI JOIN ${dim_unit} USING (id_properti)
