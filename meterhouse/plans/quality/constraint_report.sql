WITH tenants AS ${clean_tenants}, units AS ${unit_candidates}
SELECT *, count(*) AS violations
FROM (
    SELECT 'fact_bills' AS table_name, column_name, rule_name FROM ${rejected_bills}
    UNION ALL SELECT 'dim_tenant', 'id_tenant', 'unique' FROM tenants
        QUALIFY row_number() OVER (PARTITION BY id_tenant) > 1
    UNION ALL SELECT 'dim_tenant', 'nama_perusahaan', 'length' FROM tenants
        WHERE length(nama_perusahaan) > 255
    UNION ALL SELECT 'dim_tenant', 'sektor_industri',
                     if(sektor_industri IS NULL, 'not_null', 'length') FROM tenants
        WHERE sektor_industri IS NULL OR length(sektor_industri) > 100
    UNION ALL SELECT 'dim_tenant', 'asal_negara', if(asal_negara IS NULL, 'not_null', 'length')
        FROM tenants WHERE asal_negara IS NULL OR length(asal_negara) > 100
    UNION ALL SELECT 'dim_unit', 'kode_blok', 'not_null' FROM units WHERE kode_blok IS NULL
    UNION ALL SELECT 'dim_unit', 'tipe_unit', if(tipe_unit IS NULL, 'not_null', 'length')
        FROM units WHERE tipe_unit IS NULL OR length(tipe_unit) > 100
    UNION ALL SELECT 'dim_unit', 'luas_tanah', 'range' FROM units WHERE land_overflows
    UNION ALL SELECT 'dim_unit', 'luas_bangunan', 'range' FROM units WHERE building_overflows
)
GROUP BY ALL
