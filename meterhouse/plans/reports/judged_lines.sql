-- Every report line with a verdict, and with `cells` in the order of its report's columns.
WITH lines AS (
    SELECT 'bills' AS report, 5 AS header_line, [1, 3, 4] AS ids,
           ['trx_id', 'tanggal', 'tenant_id', 'properti_id', 'pemakaian_listrik', 'pemakaian_air',
            'service_charge_base'] AS wanted, *
    FROM bill_report_lines
    UNION ALL
    SELECT 'tenants', 4, [1], ['tenant_id', 'nama_perusahaan', 'sektor_industri', 'asal_negara'], *
    FROM tenant_report_lines
), pieces AS (
    SELECT *, row_number() OVER (PARTITION BY report, file_name ORDER BY src_pos) AS line_no,
           regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",][^,]*|),') AS found
    FROM lines
), split AS (
    SELECT *, CASE WHEN array_to_string(found, '') = line_text || ',' THEN
        [if(starts_with(f, '"'), replace(f[2:-3], '""', '"'), left(f, -1)) FOR f IN found]
    END AS fields
    FROM pieces
), headed AS (
    SELECT s.*, h.fields AS header, ${null_spellings} AS spellings,
           [s.fields[list_position(h.fields, w)] FOR w IN s.wanted] AS cells,
           coalesce(list_has_all(h.fields, s.wanted), false) AS readable
    FROM split s
    LEFT JOIN (FROM split WHERE line_no = header_line) h USING (report, file_name)
)
SELECT report, file_name, line_no, line_text,
       [if(list_contains(spellings, c), NULL, c) FOR c IN headed.cells] AS cells,
       CASE WHEN line_no = header_line THEN if(readable, 'header', 'bad_header')
            WHEN line_no < header_line OR NOT readable THEN 'other'
            WHEN fields IS NULL THEN 'bad_quoting'
            WHEN NOT regexp_full_match(coalesce(headed.cells[1], ''),
                                       ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') THEN 'other'
            WHEN len(fields) > len(header) THEN 'extra_fields'
            WHEN list_bool_and([regexp_full_match(coalesce(c, ''), ' *[+-]?\d+ *')
                                AND try_cast(c AS BIGINT) IS NOT NULL
                                FOR c IN list_select(headed.cells, ids)]) THEN 'row'
            ELSE 'bad_id' END AS verdict
FROM headed
