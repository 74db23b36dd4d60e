SELECT id_properti, date_trunc('month', tanggal_tagihan)::DATE AS bill_month, trx_id, id_tenant,
       CASE WHEN abs(pemakaian_listrik) <= 50000 THEN abs(pemakaian_listrik) END AS kwh,
       CASE WHEN pemakaian_air >= 0 THEN pemakaian_air END AS water
FROM ${latest_bills}
WHERE tanggal_tagihan IS NOT NULL AND id_properti IS NOT NULL
QUALIFY src_pos = max(src_pos) OVER (PARTITION BY id_properti, bill_month)
