SELECT *, quantile_cont(intensity, 0.5) OVER (PARTITION BY tipe_unit) AS type_median,
       quantile_cont(intensity, 0.9) OVER (PARTITION BY tipe_unit) AS type_p90
FROM (SELECT id_properti, tipe_unit, count(*) AS months_read,
             avg(kwh) / max(luas_bangunan) AS intensity
      FROM ${unit_month_usage} JOIN ${dim_unit} USING (id_properti)
      WHERE kwh IS NOT NULL AND luas_bangunan > 0
      GROUP BY ALL)
