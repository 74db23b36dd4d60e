WITH bills AS ${latest_bills}, tenants AS ${dim_tenant}
SELECT *, date_trunc('month', tanggal_tagihan)::DATE AS bill_month FROM ${loadable_bills}
