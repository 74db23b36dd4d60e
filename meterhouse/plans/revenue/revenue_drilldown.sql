SELECT grain, period_label, count(*) AS bills, count(DISTINCT id_tenant) AS tenants,
       sum(pemakaian_listrik) AS kwh, sum(biaya_akhir) AS revenue
FROM (SELECT *, unnest(['all', 'year', 'quarter', 'month', 'day']) AS grain,
             unnest(['all', tahun::VARCHAR, tahun_kuartal, strftime(bill_month, '%Y-%m'),
                     tanggal_tagihan::VARCHAR]) AS period_label
      FROM ${wide_facts})
GROUP BY ALL
