WITH merged AS (SELECT * EXCLUDE (merge_action) FROM ${merge_bill_delivery}), days AS (
    FROM merged
    UNION ALL BY NAME
    SELECT released.* EXCLUDE (id_waktu), tanggal_tagihan
    FROM ${replay_rejected_bills} released JOIN ${dim_time} USING (id_waktu)
    WHERE trx_id NOT IN (SELECT trx_id FROM merged)
), earlier AS ${dashboard_table}, shown AS (
    SELECT trx_id, tanggal_tagihan, bulan, bulan_angka, kuartal, tahun_kuartal, hari, tahun,
           nama_perusahaan, sektor_industri, asal_negara,
           kode_blok, tipe_unit, luas_tanah, luas_bangunan, kapasitas_listrik,
           pemakaian_listrik, tagihan_listrik, pemakaian_air, tagihan_air, service_charge,
           pajak_pju, biaya_akhir
    FROM ${calendar_labels} JOIN ${merge_tenant_delivery} USING (id_tenant)
    JOIN ${dim_unit} USING (id_properti)
), differing AS (FROM shown EXCEPT FROM earlier)
SELECT *, CASE WHEN trx_id NOT IN (SELECT trx_id FROM earlier) THEN 'inserted'
               WHEN trx_id IN (SELECT trx_id FROM differing) THEN 'updated'
               ELSE 'unchanged' END AS merge_action
FROM shown
