SELECT trx_id, tanggal_tagihan, bulan, bulan_angka, kuartal, tahun_kuartal, hari, tahun,
       nama_perusahaan, sektor_industri, asal_negara,
       kode_blok, tipe_unit, luas_tanah, luas_bangunan, kapasitas_listrik,
       pemakaian_listrik, tagihan_listrik, pemakaian_air, tagihan_air, service_charge, pajak_pju,
       biaya_akhir
FROM ${wide_facts}
