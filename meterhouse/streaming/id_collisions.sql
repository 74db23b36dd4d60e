SELECT a.src_pos AS src_pos_a, b.src_pos AS src_pos_b, trx_id,
       a.tenant_id AS tenant_a, b.tenant_id AS tenant_b
FROM raw_bills a JOIN raw_bills b USING (trx_id)
WHERE a.src_pos < b.src_pos
  AND b.received_at BETWEEN a.received_at - INTERVAL 168 HOUR AND a.received_at + INTERVAL 168 HOUR
  AND (a.tenant_id IS DISTINCT FROM b.tenant_id OR a.properti_id IS DISTINCT FROM b.properti_id)
