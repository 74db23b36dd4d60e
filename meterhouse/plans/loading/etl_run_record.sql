WITH raw_bills AS ${delivered_bills}, raw_tenants AS ${delivered_tenants}, delivered AS (
    SELECT report, count(status) AS files, count(*) FILTER (status <> 'ok') AS flawed_files,
           coalesce(sum(accepted_rows), 0)::BIGINT AS accepted_rows,
           coalesce(sum(malformed_rows), 0)::BIGINT AS malformed_rows
    FROM (VALUES ('bills'), ('tenants')) kinds(report) LEFT JOIN ${report_total_check} USING (report)
    GROUP BY report
)
SELECT report AS subject, figure, count_value, NULL::DOUBLE AS median_value
FROM delivered UNPIVOT (count_value FOR figure IN (files, flawed_files, accepted_rows, malformed_rows))
UNION ALL SELECT 'anomalies', anomaly, affected_rows, NULL FROM ${anomaly_report}
UNION ALL SELECT 'medians', measure, NULL, median_value FROM ${imputation_medians}
UNION ALL SELECT table_name, 'stored_rows', size, NULL FROM ${star_sizes}
UNION ALL SELECT table_name, 'rejected_rows', bad_rows, NULL FROM ${warehouse_strict_load}
          WHERE table_name <> 'dim_time'
