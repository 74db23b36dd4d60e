-- Each lost bill is priced under its own position, since its transaction id is shared.
WITH bills AS (
    SELECT * REPLACE (src_pos AS trx_id)
    FROM (FROM ${parsed_bills}
          WHERE src_pos IN (SELECT src_pos FROM ${superseded_bills} WHERE kind = 'other_bill')
          QUALIFY src_pos = max(src_pos) OVER (PARTITION BY trx_id, id_tenant, id_properti))
), tenants AS ${dim_tenant}
SELECT raw_bills.src_pos, raw_bills.trx_id, lost.* EXCLUDE (trx_id),
       EXISTS (FROM ${dated_facts} facts
               WHERE facts.id_tenant = lost.id_tenant AND facts.id_properti = lost.id_properti
                 AND facts.bill_month = date_trunc('month', lost.tanggal_tagihan)) AS already_billed
FROM ${loadable_bills} lost JOIN raw_bills ON raw_bills.src_pos = lost.trx_id
