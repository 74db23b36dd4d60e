WITH raw_bills AS ${delivered_bills}, raw_tenants AS ${delivered_tenants}
FROM ${dashboard_table}
