SELECT received_at::DATE AS received_on, count(*) AS raw_rows,
       count(*) - count(l.trx_id) AS superseded_rows,
       count(l.trx_id) - count(f.trx_id) AS rejected_rows, count(f.trx_id) AS loaded_rows,
       coalesce(sum(biaya_akhir), 0) AS loaded_revenue
FROM raw_bills
LEFT JOIN ${latest_bills} l USING (src_pos)
LEFT JOIN ${dated_facts} f ON f.trx_id = l.trx_id
GROUP BY ALL
