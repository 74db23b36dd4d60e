-- The rows of `bills`, filled with the landed bills' medians and charged in decimal arithmetic.
WITH fills AS (
    SELECT measure, (try_cast(quantile_disc(amount, 0.5)::VARCHAR AS DECIMAL(32,10))
                     - try_cast(quantile_disc(-amount, 0.5)::VARCHAR AS DECIMAL(32,10))) * 0.5 AS v
    FROM ${bill_amounts}
    GROUP BY measure
), filled AS (
    SELECT *,
           coalesce(abs(pemakaian_listrik)::VARCHAR,
                    (SELECT v::VARCHAR FROM fills WHERE measure = 'pemakaian_listrik')) AS e,
           coalesce(pemakaian_air::VARCHAR,
                    (SELECT v::VARCHAR FROM fills WHERE measure = 'pemakaian_air')) AS w,
           coalesce(service_charge_base::VARCHAR,
                    (SELECT v::VARCHAR FROM fills WHERE measure = 'service_charge_base')) AS s
    FROM bills
), exact AS (
    SELECT *, try_cast(if(e::DOUBLE > 50000, '50000', e) AS DECIMAL(32,11)) AS kwh,
           try_cast(w AS DECIMAL(32,11)) AS water, try_cast(s AS DECIMAL(32,11)) AS service
    FROM filled
)
SELECT trx_id, src_pos, tanggal_tagihan, id_tenant, id_properti,
       try_cast(round(kwh, 2) AS DECIMAL(12,2)) AS pemakaian_listrik,
       try_cast(round(kwh * 1500, 2) AS DECIMAL(15,2)) AS tagihan_listrik,
       try_cast(round(water, 2) AS DECIMAL(12,2)) AS pemakaian_air,
       try_cast(round(water * 5000, 2) AS DECIMAL(15,2)) AS tagihan_air,
       try_cast(round(service, 2) AS DECIMAL(15,2)) AS service_charge,
       try_cast(round(kwh * 150, 2) AS DECIMAL(15,2)) AS pajak_pju,
       try_cast(round(kwh * 1650 + water * 5000 + service, 2) AS DECIMAL(15,2)) AS biaya_akhir,
       e IS NULL AS no_kwh, w IS NULL AS no_water, s IS NULL AS no_service,
       coalesce(round(water, 2) < 0, w::DOUBLE < 0, false) AS negative_water
FROM exact
