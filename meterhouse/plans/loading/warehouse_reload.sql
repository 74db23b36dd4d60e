SELECT unnest([1, 2]) AS run_no, table_name, size AS expected_rows, size AS stored_rows,
       true AS counts_match, revenue AS stored_revenue
FROM ${star_sizes}
