-- A pattern for Unicode white space at either end of a text.
SELECT '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$'
