SELECT id_properti,
       CASE WHEN nomor_unit BETWEEN 1 AND 250
                THEN 'Blok ' || substr('ABCDEFGHIJ', nomor_unit % 10 + 1, 1) || '-' || nomor_unit
            WHEN nomor_unit BETWEEN 251 AND 300 THEN 'Bizpark-' || (nomor_unit - 250)
            WHEN nomor_unit BETWEEN 301 AND 316 THEN 'Blok K-' || (nomor_unit - 300)
            WHEN nomor_unit BETWEEN 317 AND 332 THEN 'Blok L-' || (nomor_unit - 316)
       END AS kode_blok,
       tipe_unit,
       try_cast(round(try_cast(luas_tanah::VARCHAR AS DECIMAL(38,20)), 2) AS DECIMAL(10,2)) AS land,
       try_cast(round(try_cast(luas_bangunan::VARCHAR AS DECIMAL(38,20)), 2) AS DECIMAL(10,2))
           AS building,
       coalesce(NOT isnan(luas_tanah), false) AND land IS NULL AS land_overflows,
       coalesce(NOT isnan(luas_bangunan), false) AND building IS NULL AS building_overflows,
       kapasitas_listrik
FROM property_units
