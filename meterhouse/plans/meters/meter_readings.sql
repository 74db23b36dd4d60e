SELECT id_properti, bill_month, unnest(['kwh', 'water']) AS meter, unnest([kwh, water]) AS reading
FROM ${unit_month_usage}
