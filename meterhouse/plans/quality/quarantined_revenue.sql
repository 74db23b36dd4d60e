WITH bills AS ${latest_bills}
SELECT column_name, rule_name, count(*) AS bills, coalesce(sum(biaya_akhir), 0) AS revenue,
       count(*) FILTER (faults = 1) AS releasable_bills,
       coalesce(sum(biaya_akhir) FILTER (faults = 1), 0) AS releasable_revenue
FROM (SELECT *, count(*) OVER (PARTITION BY trx_id) AS faults FROM ${rejected_bills})
JOIN ${priced_bills} USING (trx_id)
GROUP BY ALL
