WITH bills AS (FROM ${latest_bills} ANTI JOIN ${dated_facts} USING (trx_id)),
     tenants AS ${merge_tenant_delivery}
SELECT trx_id, id_waktu, f.* EXCLUDE (trx_id, tanggal_tagihan)
FROM ${loadable_bills} f JOIN ${dim_time} USING (tanggal_tagihan)
