SELECT date_trunc('month', tanggal_tagihan)::DATE AS bill_month,
       count(*) FILTER (NOT merged) AS bills_before,
       sum(if(merged, 0, biaya_akhir)) AS revenue_before,
       count(*) FILTER (merged) AS bills_after,
       sum(if(merged, biaya_akhir, 0)) AS revenue_after,
       revenue_after - revenue_before AS revenue_change
FROM (SELECT false AS merged, tanggal_tagihan, biaya_akhir FROM ${dated_facts}
      UNION ALL SELECT true, tanggal_tagihan, biaya_akhir FROM ${merge_bill_delivery})
GROUP BY 1
