WITH medians AS (
    SELECT *,
           if(id_properti IS NULL, NULL, median(amount) OVER (PARTITION BY measure, id_properti))
               AS of_unit,
           if(tipe_unit IS NULL, NULL, median(amount) OVER (PARTITION BY measure, tipe_unit))
               AS of_type,
           median(amount) OVER (PARTITION BY measure) AS of_all
    FROM ${bill_amounts} LEFT JOIN ${dim_unit} USING (id_properti)
)
SELECT trx_id, measure,
       CASE WHEN of_unit IS NOT NULL THEN 'unit' WHEN of_type IS NOT NULL THEN 'type'
            WHEN of_all IS NOT NULL THEN 'global' END AS basis,
       coalesce(of_unit, of_type, of_all) AS filled_value
FROM medians
WHERE amount IS NULL
