SELECT row_number() OVER (ORDER BY id_tenant) AS row_no, id_tenant AS tenant_id,
       if(list_contains(spellings, nama_perusahaan), NULL, nama_perusahaan) AS nama_perusahaan,
       if(list_contains(spellings, sektor_industri), NULL, sektor_industri) AS sektor_industri,
       if(list_contains(spellings, asal_negara), NULL, asal_negara) AS asal_negara
FROM (SELECT *, ${null_spellings} AS spellings FROM ${dim_tenant})
