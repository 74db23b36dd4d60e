SELECT src_pos, tenant_id AS id_tenant,
       coalesce(nama_perusahaan, 'Tenant Tidak Diketahui') AS nama_perusahaan,
       CASE sector WHEN 'mnfktur' THEN 'Manufaktur'
                   WHEN 'LOGISTIK' THEN 'Logistik'
                   WHEN 'elektronika' THEN 'Elektronik'
                   ELSE sector END AS sektor_industri,
       asal_negara, exported_on
FROM (SELECT *, regexp_replace(sektor_industri, ${white_space}, '', 'g') AS sector FROM raw_tenants)
