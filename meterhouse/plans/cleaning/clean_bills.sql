WITH repaired AS (
    SELECT *,
           coalesce(abs(pemakaian_listrik), median(abs(pemakaian_listrik)) OVER ()) AS filled,
           CASE WHEN filled > 50000 THEN 50000 ELSE filled END AS kwh,
           coalesce(pemakaian_air, median(pemakaian_air) OVER ()) AS water,
           coalesce(service_charge_base, median(service_charge_base) OVER ()) AS service
    FROM ${latest_bills}
)
SELECT trx_id, src_pos, tanggal_tagihan, id_tenant, id_properti,
       kwh AS pemakaian_listrik, kwh * 1500 AS tagihan_listrik,
       water AS pemakaian_air, water * 5000 AS tagihan_air,
       service AS service_charge, tagihan_listrik * 0.1 AS pajak_pju,
       tagihan_listrik + tagihan_air + service + pajak_pju AS biaya_akhir
FROM repaired
