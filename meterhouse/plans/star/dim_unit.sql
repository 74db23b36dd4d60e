SELECT id_properti, kode_blok, tipe_unit, land AS luas_tanah, building AS luas_bangunan,
       kapasitas_listrik
FROM ${unit_candidates}
WHERE kode_blok IS NOT NULL AND length(tipe_unit) <= 100
  AND NOT land_overflows AND NOT building_overflows
