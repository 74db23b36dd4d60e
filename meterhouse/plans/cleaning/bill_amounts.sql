-- One row per current bill and amount, electricity without its sign.
SELECT trx_id, id_properti,
       unnest(['pemakaian_listrik', 'pemakaian_air', 'service_charge_base']) AS measure,
       unnest([abs(pemakaian_listrik), pemakaian_air, service_charge_base]) AS amount
FROM ${latest_bills}
