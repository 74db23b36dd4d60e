SELECT row_number() OVER (ORDER BY file_name, row_no) AS src_pos, * EXCLUDE (file_name, row_no)
FROM ${extract_bill_reports}
