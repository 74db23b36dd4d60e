SELECT trx_id, tariff_id, biaya_akhir,
       round(pemakaian_listrik::DECIMAL(30,2) * coalesce(tarif_listrik, 1500)
                 * (100 + coalesce(persen_pju, 10)::BIGINT) * 0.01
             + pemakaian_air::DECIMAL(30,2) * coalesce(tarif_air, 5000)
             + service_charge, 2)::DECIMAL(38,2) AS rerated_total,
       rerated_total - biaya_akhir AS difference
FROM ${wide_facts} f
LEFT JOIN tariffs t ON t.tipe_unit = f.tipe_unit AND t.valid_from <= f.tanggal_tagihan
QUALIFY row_number() OVER (PARTITION BY trx_id ORDER BY valid_from DESC, tariff_id DESC) = 1
