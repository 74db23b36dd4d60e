SELECT id_properti, bill_month, kode_blok, id_tenant, kwh,
       kapasitas_listrik * day(last_day(bill_month)) * 24 / 1000 AS possible_kwh,
       kwh / possible_kwh AS load_factor
FROM ${unit_month_usage} JOIN ${dim_unit} USING (id_properti)
WHERE kapasitas_listrik > 0 AND round(kwh - possible_kwh, 7) > 0
