WITH sent AS (
    SELECT id_tenant, id_properti, date_trunc('month', tanggal_tagihan)::DATE AS bill_month,
           bool_or(src_pos IN (SELECT max(src_pos) FROM raw_bills GROUP BY trx_id)) AS kept
    FROM ${parsed_bills}
    GROUP BY 1, 2, 3
)
SELECT lease_id, bill_month, id_tenant, id_properti,
       if(kept IS NULL, 'absent', 'superseded') AS cause
FROM ${usable_leases}
JOIN ${billing_months} ON start_date <= last_day(bill_month) AND bill_month <= ends
LEFT JOIN sent USING (id_tenant, id_properti, bill_month)
WHERE kept IS NOT true
