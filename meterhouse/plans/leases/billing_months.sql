SELECT unnest(generate_series(DATE '2023-06-01', DATE '2026-05-01', INTERVAL 1 MONTH))::DATE
    AS bill_month
