SELECT a.lease_id AS lease_a, b.lease_id AS lease_b, id_properti,
       greatest(a.start_date, b.start_date) AS overlap_from,
       least(a.end_date, b.end_date) AS overlap_to, a.id_tenant = b.id_tenant AS same_tenant
FROM ${usable_leases} a JOIN ${usable_leases} b USING (id_properti)
WHERE a.lease_id < b.lease_id AND a.start_date <= b.ends AND b.start_date <= a.ends
