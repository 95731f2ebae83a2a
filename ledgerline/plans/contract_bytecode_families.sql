-- One row per distinct clean 2026 bytecode: SHA-256, length, contracts, smallest address.
WITH cc AS (SELECT trim(address, ' ') AS address, trim(bytecode, ' ') AS bytecode FROM (SELECT DISTINCT address, bytecode FROM chain_contracts WHERE date BETWEEN '2026-01-01' AND '2026-12-31') r)
SELECT sha256(bytecode) AS code_hash, CAST(length(bytecode) AS INTEGER) AS code_length,
       count(DISTINCT address) AS contracts, min(address) AS first_address
FROM cc WHERE bytecode IS NOT NULL GROUP BY bytecode
