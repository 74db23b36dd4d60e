SELECT id_tenant, nama_perusahaan, sektor_industri, asal_negara
FROM ${clean_tenants}
QUALIFY src_pos = max(src_pos) OVER (PARTITION BY id_tenant)
    AND length(nama_perusahaan) <= 255 AND length(sektor_industri) <= 100
    AND length(asal_negara) <= 100
