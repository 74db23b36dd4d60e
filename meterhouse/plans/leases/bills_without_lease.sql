SELECT trx_id, tanggal_tagihan, b.id_tenant, b.id_properti,
       last(l.id_tenant ORDER BY start_date, lease_id) AS holder_tenant
FROM ${latest_bills} b
LEFT JOIN ${usable_leases} l
    ON l.id_properti = b.id_properti AND tanggal_tagihan BETWEEN start_date AND ends
WHERE tanggal_tagihan IS NOT NULL AND b.id_tenant IS NOT NULL AND b.id_properti IS NOT NULL
GROUP BY ALL
HAVING count(*) FILTER (l.id_tenant = b.id_tenant) = 0
