WITH all_bills AS (
    SELECT * EXCLUDE (received_at) FROM raw_bills
    UNION ALL
    SELECT * REPLACE (src_pos + (SELECT coalesce(max(src_pos), 0) FROM raw_bills) AS src_pos)
    FROM ${delivered_bills}
), all_tenants AS (
    FROM raw_tenants
    UNION ALL
    SELECT * REPLACE (src_pos + (SELECT coalesce(max(src_pos), 0) FROM raw_tenants) AS src_pos)
    FROM ${delivered_tenants}
)
SELECT trx_id,
       CASE WHEN o.trx_id IS NULL THEN 'inserted' WHEN n.trx_id IS NULL THEN 'deleted'
            ELSE 'updated' END AS change_kind,
       o.biaya_akhir AS old_total, n.biaya_akhir AS new_total
FROM ${dated_facts} o
FULL JOIN (WITH raw_bills AS (FROM all_bills), raw_tenants AS (FROM all_tenants)
           FROM ${dated_facts}) n USING (trx_id)
WHERE o IS DISTINCT FROM n
