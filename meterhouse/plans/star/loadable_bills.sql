-- The rows of `bills` that break no constraint, given the tenant dimension `tenants`.
SELECT * EXCLUDE (src_pos, no_kwh, no_water, no_service, negative_water)
FROM ${priced_bills}
WHERE COLUMNS(*) IS NOT NULL AND NOT negative_water
  AND id_tenant IN (SELECT id_tenant FROM tenants)
  AND id_properti IN (SELECT id_properti FROM ${dim_unit})
