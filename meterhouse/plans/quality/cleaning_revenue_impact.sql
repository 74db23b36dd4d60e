SELECT bill_month, sum(biaya_akhir) AS revenue,
       count(*) FILTER (e IS NULL OR w IS NULL OR s IS NULL) AS imputed_bills,
       sum(if(e IS NULL, tagihan_listrik + pajak_pju, 0) + if(w IS NULL, tagihan_air, 0)
           + if(s IS NULL, service_charge, 0)) AS imputed_revenue,
       sum(if(e < 0, tagihan_listrik + pajak_pju, 0)) AS flipped_revenue,
       count(*) FILTER (abs(e) > 50000) AS capped_bills,
       sum(if(abs(e) > 50000, abs(e) - 50000, 0)) AS capped_kwh
FROM ${dated_facts}
JOIN (SELECT trx_id, pemakaian_listrik AS e, pemakaian_air AS w, service_charge_base AS s
      FROM ${latest_bills}) USING (trx_id)
GROUP BY ALL
