-- The rows of `days` with the labels of their dates.
SELECT *, monthname(tanggal_tagihan) AS bulan, month(tanggal_tagihan)::INT AS bulan_angka,
       'Q' || quarter(tanggal_tagihan) AS kuartal,
       year(tanggal_tagihan) || '-Q' || quarter(tanggal_tagihan) AS tahun_kuartal,
       dayname(tanggal_tagihan) AS hari, year(tanggal_tagihan)::INT AS tahun
FROM days
