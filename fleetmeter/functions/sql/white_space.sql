-- All Unicode white space as one string.
SELECT string_agg(chr(code::INT), '')
FROM range(9, 12289) codes(code)
WHERE regexp_matches(chr(code::INT), '[\pZ\t-\r\x85]')
