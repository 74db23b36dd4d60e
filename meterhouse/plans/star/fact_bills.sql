SELECT trx_id, id_waktu, f.* EXCLUDE (trx_id, tanggal_tagihan, bill_month)
FROM ${dated_facts} f JOIN ${dim_time} USING (tanggal_tagihan)
