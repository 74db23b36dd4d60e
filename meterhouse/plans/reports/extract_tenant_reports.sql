SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS row_no,
       cells[1]::BIGINT AS tenant_id, cells[2] AS nama_perusahaan, cells[3] AS sektor_industri,
       cells[4] AS asal_negara
FROM ${judged_lines}
WHERE report = 'tenants' AND verdict = 'row'
