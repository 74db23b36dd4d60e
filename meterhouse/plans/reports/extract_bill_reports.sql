SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS row_no,
       cells[1]::BIGINT AS trx_id, cells[2] AS tanggal, cells[3]::BIGINT AS tenant_id,
       cells[4]::BIGINT AS properti_id, cells[5] AS pemakaian_listrik, cells[6] AS pemakaian_air,
       cells[7] AS service_charge_base
FROM ${judged_lines}
WHERE report = 'bills' AND verdict = 'row'
