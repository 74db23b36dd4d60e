WITH daily AS (
    SELECT *, [nama_perusahaan, sektor_industri, asal_negara] AS attributes
    FROM ${clean_tenants}
    QUALIFY src_pos = max(src_pos) OVER (PARTITION BY id_tenant, exported_on)
), starts AS (
    FROM daily
    QUALIFY attributes IS DISTINCT FROM
        lag(attributes) OVER (PARTITION BY id_tenant ORDER BY exported_on)
)
SELECT id_tenant, (row_number() OVER by_date)::INT AS version_no, nama_perusahaan, sektor_industri,
       asal_negara, exported_on AS valid_from, lead(exported_on) OVER by_date AS valid_to
FROM starts
WINDOW by_date AS (PARTITION BY id_tenant ORDER BY exported_on)
