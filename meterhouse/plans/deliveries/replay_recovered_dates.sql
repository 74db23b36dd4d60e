WITH bills AS (
    SELECT latest.* REPLACE (recovered_date AS tanggal_tagihan)
    FROM ${latest_bills} latest JOIN ${recover_bill_dates} USING (src_pos)
), tenants AS ${dim_tenant}, released AS ${loadable_bills}, held AS ${dim_time}, keyed AS (
    SELECT id_waktu, tanggal_tagihan FROM held
    UNION ALL
    SELECT ((SELECT count(*) FROM held) + row_number() OVER (ORDER BY min(src_pos)))::INT,
           tanggal_tagihan
    FROM bills SEMI JOIN released USING (trx_id) ANTI JOIN held USING (tanggal_tagihan)
    GROUP BY tanggal_tagihan
)
SELECT trx_id, id_waktu, released.* EXCLUDE (trx_id) FROM released JOIN keyed USING (tanggal_tagihan)
