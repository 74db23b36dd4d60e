WITH held AS (SELECT * EXCLUDE (bill_month) FROM ${dated_facts}),
     bills AS (WITH raw_bills AS ${delivered_bills} FROM ${latest_bills}),
     tenants AS ${merge_tenant_delivery},
     changed AS (FROM ${loadable_bills} EXCEPT FROM held)
SELECT *, if(trx_id IN (SELECT trx_id FROM held), 'updated', 'inserted') AS merge_action
FROM changed
UNION ALL SELECT *, 'unchanged' FROM held ANTI JOIN changed USING (trx_id)
