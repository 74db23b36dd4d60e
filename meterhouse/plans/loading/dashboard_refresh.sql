SELECT stage, date_trunc('month', tanggal_tagihan)::DATE AS bill_month, count(*) AS bills,
       sum(biaya_akhir) AS revenue
FROM (SELECT 'stale' AS stage, * FROM ${dashboard_table}
      UNION ALL SELECT 'refreshed', * FROM ${etl_reports_to_dashboard})
GROUP BY ALL
