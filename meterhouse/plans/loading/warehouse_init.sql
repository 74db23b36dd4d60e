SELECT object_name, kind, 0::BIGINT AS rows_after_init, size AS rows_after_load
FROM (SELECT table_name AS object_name, 'table' AS kind, size FROM ${star_sizes}
      UNION ALL SELECT 'dashboard_table', 'materialized', count(*) FROM ${dashboard_table}
      UNION ALL SELECT 'quarter_summary', 'view', count(*) FROM ${quarter_summary}
      UNION ALL SELECT 'sector_month_summary', 'view', count(*) FROM ${sector_month_summary}
      UNION ALL SELECT 'country_summary', 'view', count(*) FROM ${country_summary}
      UNION ALL SELECT 'top_tenants', 'view', count(*) FROM ${top_tenants})
