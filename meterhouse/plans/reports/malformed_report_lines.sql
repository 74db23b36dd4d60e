SELECT report, file_name, line_no, verdict AS reason, line_text
FROM ${judged_lines}
WHERE verdict IN ('bad_header', 'bad_quoting', 'extra_fields', 'bad_id')
