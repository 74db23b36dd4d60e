WITH stripped AS (
    SELECT src_pos, regexp_replace(tanggal, ${white_space}, '', 'g') AS txt FROM raw_bills
), tried AS (
    SELECT *, CASE
        WHEN regexp_full_match(txt, '\d{4}-\d\d-\d\d') THEN try_strptime(txt, '%Y-%m-%d')
        WHEN regexp_full_match(txt, '\d\d?/\d\d?/\d{4}') THEN try_strptime(txt, '%d/%m/%Y')
    END::DATE AS found
    FROM stripped
)
SELECT src_pos,
       CASE WHEN year(found) BETWEEN 1678 AND 2261 THEN found END AS tanggal_tagihan,
       CASE WHEN coalesce(txt, '') = '' THEN 'missing'
            WHEN tanggal_tagihan IS NULL THEN 'unreadable'
            WHEN contains(txt, '-') THEN 'iso'
            ELSE 'day_first' END AS date_style
FROM tried
