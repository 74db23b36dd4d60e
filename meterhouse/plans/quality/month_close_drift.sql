WITH bills AS (
    SELECT p.trx_id, src_pos, received_at, date_trunc('month', tanggal_tagihan)::DATE AS bill_month,
           least(abs(coalesce(p.pemakaian_listrik, 0)), 50000) AS kwh
    FROM ${parsed_bills} p JOIN raw_bills USING (src_pos)
), judged AS (
    SELECT *,
           b.received_at < b.bill_month + INTERVAL 1 MONTH AND NOT EXISTS (
               FROM raw_bills r WHERE r.trx_id = b.trx_id AND r.src_pos > b.src_pos
                                  AND r.received_at < b.bill_month + INTERVAL 1 MONTH) AS at_close,
           NOT EXISTS (FROM raw_bills r WHERE r.trx_id = b.trx_id AND r.src_pos > b.src_pos) AS kept
    FROM bills b
    WHERE bill_month IS NOT NULL
)
SELECT bill_month,
       count(*) FILTER (at_close) AS closed_bills, sum(if(at_close, kwh, 0)) AS closed_kwh,
       count(*) FILTER (kept) AS final_bills, sum(if(kept, kwh, 0)) AS final_kwh
FROM judged
WHERE at_close OR kept
GROUP BY ALL
