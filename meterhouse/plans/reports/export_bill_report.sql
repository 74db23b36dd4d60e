WITH written AS (
    SELECT *, [if(a < 0, '-', '') || replace(format('{:,}', trunc(abs(a))::BIGINT), ',', '.')
               || ',' || right(a::VARCHAR, 2)
               FOR a IN [pemakaian_listrik, pemakaian_air, service_charge]] AS texts
    FROM ${dated_facts}
)
SELECT trx_id, bill_month,
       format('{},{},{},{},"{}","{}","Rp. {}"', trx_id, strftime(tanggal_tagihan, '%d/%m/%Y'),
              id_tenant, id_properti, texts[1], texts[2], texts[3]) AS line_text,
       count(*) OVER (PARTITION BY bill_month) AS footer_total
FROM written
