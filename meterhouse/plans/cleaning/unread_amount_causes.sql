WITH cells AS (
    SELECT date_trunc('month', tanggal_tagihan)::DATE AS bill_month, id_properti,
           unnest(['pemakaian_listrik', 'pemakaian_air', 'service_charge_base']) AS measure,
           unnest([r.pemakaian_listrik, r.pemakaian_air, r.service_charge_base]) AS txt,
           unnest([p.pemakaian_listrik, p.pemakaian_air, p.service_charge_base]) AS amount
    FROM raw_bills r JOIN ${parsed_bills} p USING (src_pos)
)
SELECT bill_month, measure,
       CASE WHEN regexp_replace(coalesce(txt, ''), ${white_space}, '', 'g') = '' THEN 'blank'
            WHEN regexp_matches(upper(txt), 'RUSAK|MATI|N/A|CATATAN') THEN 'meter_note'
            WHEN regexp_matches(txt, '[0-9]') THEN 'bad_number'
            ELSE 'other_text' END AS cause,
       count(*) AS unread_rows, count(DISTINCT id_properti) AS units
FROM cells
WHERE amount IS NULL
GROUP BY 1, 2, 3
