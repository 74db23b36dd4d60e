SELECT r.src_pos, trx_id, k.src_pos AS kept_src_pos,
       CASE WHEN [r.tenant_id, r.properti_id] IS DISTINCT FROM [k.tenant_id, k.properti_id]
                THEN 'other_bill'
            WHEN [r.tanggal, r.pemakaian_listrik, r.pemakaian_air, r.service_charge_base]
                IS DISTINCT FROM
                 [k.tanggal, k.pemakaian_listrik, k.pemakaian_air, k.service_charge_base]
                THEN 'correction'
            ELSE 'copy' END AS kind
FROM raw_bills r
JOIN (FROM raw_bills QUALIFY src_pos = max(src_pos) OVER (PARTITION BY trx_id)) k USING (trx_id)
WHERE r.src_pos < k.src_pos
