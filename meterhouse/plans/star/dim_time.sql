WITH days AS (
    SELECT (row_number() OVER (ORDER BY min(src_pos)))::INT AS id_waktu, tanggal_tagihan
    FROM ${latest_bills}
    WHERE tanggal_tagihan IS NOT NULL
    GROUP BY tanggal_tagihan
)
FROM ${calendar_labels}
