WITH cells AS (
    SELECT unnest(['tanggal', 'pemakaian_listrik', 'pemakaian_air', 'service_charge_base'])
               AS column_name,
           unnest([r.tanggal, r.pemakaian_listrik, r.pemakaian_air, r.service_charge_base]) AS txt,
           unnest([p.tanggal_tagihan IS NULL, p.pemakaian_listrik IS NULL, p.pemakaian_air IS NULL,
                   p.service_charge_base IS NULL]) AS unread
    FROM raw_bills r JOIN ${parsed_bills} p USING (src_pos)
)
SELECT column_name, regexp_replace(txt, '[0-9]+', '9', 'g') AS shape, count(*) AS value_rows,
       count(DISTINCT txt) AS distinct_values, count(*) FILTER (unread) AS unreadable_rows
FROM cells
GROUP BY ALL
