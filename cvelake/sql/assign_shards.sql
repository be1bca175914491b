-- The 160-bit SHA-1 of each id modulo 12, folded one 32-bit word at a time.
WITH h AS (SELECT cve_id, sha1(cve_id) AS d FROM cve_store),
w AS (SELECT cve_id,
        ('0x' || substr(d, 1, 8))::BIGINT AS w0, ('0x' || substr(d, 9, 8))::BIGINT AS w1,
        ('0x' || substr(d, 17, 8))::BIGINT AS w2, ('0x' || substr(d, 25, 8))::BIGINT AS w3,
        ('0x' || substr(d, 33, 8))::BIGINT AS w4 FROM h)
SELECT cve_id,
  CAST((((((((w0 % 12) * 4294967296 + w1) % 12) * 4294967296 + w2) % 12) * 4294967296 + w3) % 12 * 4294967296 + w4) % 12
       AS INTEGER) AS shard
FROM w
