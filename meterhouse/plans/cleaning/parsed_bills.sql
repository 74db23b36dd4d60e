SELECT trx_id, src_pos, tanggal_tagihan, tenant_id AS id_tenant, properti_id AS id_properti,
       a.pemakaian_listrik, a.pemakaian_air, a.service_charge_base
FROM raw_bills
JOIN ${parse_amounts} a USING (src_pos)
JOIN ${parse_bill_dates} d USING (src_pos)
