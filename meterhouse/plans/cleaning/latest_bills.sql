SELECT *, count(*) OVER (PARTITION BY trx_id) AS versions
FROM ${parsed_bills}
QUALIFY src_pos = max(src_pos) OVER (PARTITION BY trx_id)
