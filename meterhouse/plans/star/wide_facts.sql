WITH days AS ${dated_facts}
FROM ${calendar_labels} JOIN ${dim_tenant} USING (id_tenant) JOIN ${dim_unit} USING (id_properti)
