SELECT id_tenant, id_properti, bill_month, count(*) AS bills,
       last(trx_id ORDER BY tanggal_tagihan, trx_id) AS last_trx_id,
       sum(biaya_akhir) AS billed_total,
       billed_total - last(biaya_akhir ORDER BY tanggal_tagihan, trx_id) AS excess_total
FROM ${dated_facts}
GROUP BY id_tenant, id_properti, bill_month
HAVING bills > 1
