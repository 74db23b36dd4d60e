WITH texts AS (
    SELECT src_pos, unnest([1, 2, 3]) AS slot,
           unnest([pemakaian_listrik, pemakaian_air, service_charge_base]) AS raw
    FROM raw_bills
), bare AS (
    SELECT src_pos, slot,
           CASE WHEN NOT regexp_matches(upper(raw), 'RUSAK|MATI|N/A|CATATAN') THEN
               regexp_replace(replace(replace(replace(raw, 'Rp.', ''), 'Rp', ''), 'RP', ''),
                              ${white_space}, '', 'g')
           END AS txt
    FROM texts
), dotted AS (
    SELECT *, len(string_split(txt, '.')) - 1 AS dots, string_split(txt, '.')[-1] AS tail FROM bare
), plain AS (
    SELECT src_pos, slot, regexp_replace(CASE
               WHEN contains(txt, ',') THEN replace(replace(txt, '.', ''), ',', '.')
               WHEN dots = 0 THEN txt
               WHEN length(tail) IN (1, 2)
                   THEN replace(left(txt, length(txt) - length(tail)), '.', '') || '.' || tail
               WHEN length(tail) = 3 OR dots > 1 THEN replace(txt, '.', '')
               ELSE txt
           END, ${white_space}, '', 'g') AS txt
    FROM dotted
), numbers AS (
    SELECT src_pos, slot,
           CASE WHEN regexp_full_match(txt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     AND isfinite(try_cast(txt AS DOUBLE))
                THEN try_cast(txt AS DOUBLE) END AS amount
    FROM plain
)
SELECT src_pos,
       max(amount) FILTER (slot = 1) AS pemakaian_listrik,
       max(amount) FILTER (slot = 2) AS pemakaian_air,
       max(amount) FILTER (slot = 3) AS service_charge_base
FROM numbers
GROUP BY src_pos
