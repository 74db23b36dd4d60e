SELECT src_pos, trx_id, id_properti, lag(src_pos, 2) OVER arrival AS first_src_pos
FROM (SELECT p.*, received_at, p.pemakaian_listrik IS NULL AS unread
      FROM ${parsed_bills} p JOIN raw_bills USING (src_pos))
WHERE id_properti IS NOT NULL
WINDOW arrival AS (PARTITION BY id_properti ORDER BY received_at, src_pos)
QUALIFY unread AND lag(unread, 1) OVER arrival AND lag(unread, 2) OVER arrival
    AND NOT lag(unread, 3, false) OVER arrival
