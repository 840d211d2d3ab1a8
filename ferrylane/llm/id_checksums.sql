-- The CRC-32 of each document id's digits, bit by bit. 3988292384 is the reversed polynomial.
SELECT doc_id,
    xor(4294967295, list_reduce(
        [4294967295]
            || [(ascii(digits[n // 8 + 1]) >> (n % 8)) & 1 FOR n IN range(8 * length(digits))],
        lambda crc, bit: xor(crc >> 1, 3988292384 * (xor(crc, bit) & 1))
    )) AS crc
FROM (SELECT DISTINCT doc_id, doc_id::VARCHAR AS digits FROM documents WHERE doc_id IS NOT NULL)
