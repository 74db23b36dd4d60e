SELECT report, file_name,
       arg_max(stated, line_no) FILTER (stated IS NOT NULL) AS stated_total,
       count(*) FILTER (verdict = 'row') AS accepted_rows,
       count(*) FILTER (verdict IN ('bad_quoting', 'extra_fields', 'bad_id')) AS malformed_rows,
       CASE WHEN NOT bool_or(verdict = 'header') THEN 'bad_header'
            WHEN stated_total IS NULL THEN 'no_total'
            WHEN stated_total = accepted_rows + malformed_rows THEN 'ok'
            ELSE 'mismatch' END AS status
FROM (SELECT *, try_cast(regexp_extract(line_text, '^Total.*: (\d{1,18})$', 1) AS BIGINT) AS stated
      FROM ${judged_lines})
GROUP BY report, file_name
