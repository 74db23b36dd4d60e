WITH unreadable AS (
    SELECT src_pos, trx_id, tanggal, regexp_replace(tanggal, ${white_space}, '', 'g') AS t
    FROM raw_bills JOIN ${parse_bill_dates} USING (src_pos)
    WHERE date_style = 'unreadable'
), forms(priority, date_form, pattern, y, m, d) AS (
    VALUES (1, 'dashed', '\d\d-\d\d-\d{4}', 7, 4, 1),
           (2, 'slashed', '\d{4}/\d\d/\d\d', 1, 6, 9),
           (3, 'compact', '\d{8}', 1, 5, 7),
           (4, 'with_time', '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?', 1, 6, 9),
           (5, 'month_first', '\d\d/\d\d/\d{4}', 7, 1, 4),
           (6, 'swapped_iso', '\d{4}-\d\d-\d\d', 1, 9, 6)
), readings AS (
    SELECT src_pos, priority, date_form,
           try_cast(concat_ws('-', substr(t, y, 4), substr(t, m, 2), substr(t, d, 2)) AS DATE)
               AS recovered_date
    FROM unreadable JOIN forms ON regexp_full_match(t, pattern)
    WHERE year(recovered_date) BETWEEN 1678 AND 2261
)
SELECT src_pos, trx_id, tanggal, recovered_date, date_form
FROM unreadable LEFT JOIN readings USING (src_pos)
QUALIFY row_number() OVER (PARTITION BY src_pos ORDER BY priority) = 1
