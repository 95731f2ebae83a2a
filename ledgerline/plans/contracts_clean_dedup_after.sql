-- Clean contract rows of 2026 with repeats removed after trimming.
SELECT DISTINCT trim(address, ' ') AS address, trim(bytecode, ' ') AS bytecode
FROM chain_contracts WHERE date BETWEEN '2026-01-01' AND '2026-12-31'
