WITH held AS ${dim_time}, days AS (
    SELECT ((SELECT count(*) FROM held) + row_number() OVER (ORDER BY min(src_pos)))::INT
               AS id_waktu,
           tanggal_tagihan
    FROM (WITH raw_bills AS ${delivered_bills} FROM ${latest_bills})
    ANTI JOIN held USING (tanggal_tagihan)
    WHERE tanggal_tagihan IS NOT NULL
    GROUP BY tanggal_tagihan
)
SELECT *, false AS is_new FROM held
UNION ALL SELECT *, true FROM ${calendar_labels}
