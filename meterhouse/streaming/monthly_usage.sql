SELECT id_tenant, date_trunc('month', tanggal_tagihan)::DATE AS bill_month, count(*) AS bills,
       count(*) - count(pemakaian_listrik) AS unread_bills,
       sum(round(least(abs(coalesce(pemakaian_listrik, 0)), 50000)::VARCHAR::DECIMAL(30,20), 2))
           AS kwh
FROM ${latest_bills}
WHERE id_tenant IS NOT NULL AND tanggal_tagihan IS NOT NULL
GROUP BY ALL
