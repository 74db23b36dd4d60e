WITH held AS ${dim_tenant},
     delivered AS (WITH raw_tenants AS ${delivered_tenants} FROM ${dim_tenant}),
     changed AS (FROM delivered EXCEPT FROM held)
SELECT *, if(id_tenant IN (SELECT id_tenant FROM held), 'updated', 'inserted') AS merge_action
FROM changed
UNION ALL SELECT *, 'unchanged' FROM held ANTI JOIN changed USING (id_tenant)
