WITH unit_months AS (
    SELECT id_properti, estate_id, if(nomor_unit <= 250, 'factory', 'shop') AS unit_family,
           u.luas_bangunan AS area,
           unnest((SELECT list(bill_month) FROM ${billing_months})) AS bill_month
    FROM ${dim_unit} u JOIN property_units USING (id_properti)
), judged AS (
    SELECT *, EXISTS (FROM ${usable_leases} l WHERE l.id_properti = u.id_properti
                      AND last_day(bill_month) BETWEEN start_date AND ends) AS leased
    FROM unit_months u
)
SELECT estate_id, unit_family, bill_month, count(*) AS units,
       count(*) FILTER (leased) AS leased_units, coalesce(sum(area), 0) AS total_area,
       coalesce(sum(area) FILTER (leased), 0) AS leased_area
FROM judged
GROUP BY ALL
