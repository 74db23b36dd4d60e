SELECT received_at::DATE AS received_on, count(*) AS raw_rows,
       count(*) FILTER (p.pemakaian_listrik < 0) AS negative_electricity,
       count(*) FILTER (abs(p.pemakaian_listrik) > 50000) AS outlier_electricity,
       count(*) - count(p.pemakaian_listrik) AS missing_electricity,
       count(*) - count(p.pemakaian_air) AS missing_water,
       count(*) - count(tanggal_tagihan) AS bad_dates,
       count(*) FILTER (datediff('month', tanggal_tagihan, received_at::DATE) > 0) AS late_rows
FROM ${parsed_bills} p JOIN raw_bills USING (src_pos)
GROUP BY ALL
