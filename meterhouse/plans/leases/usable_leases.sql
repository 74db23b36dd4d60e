SELECT DISTINCT lease_id, tenant_id AS id_tenant, properti_id AS id_properti, start_date, end_date,
       coalesce(end_date, DATE '9999-12-31') AS ends
FROM leases
WHERE tenant_id IS NOT NULL AND properti_id IS NOT NULL AND start_date <= ends
