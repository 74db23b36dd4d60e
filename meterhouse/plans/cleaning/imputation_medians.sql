SELECT measure, count(amount) AS known, count(trx_id) - count(amount) AS missing,
       median(amount) AS median_value
FROM (VALUES ('pemakaian_listrik'), ('pemakaian_air'), ('service_charge_base')) m(measure)
LEFT JOIN ${bill_amounts} USING (measure)
GROUP BY measure
