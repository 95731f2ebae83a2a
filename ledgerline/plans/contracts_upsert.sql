-- CONTRACTS after merging 2026 into an empty table: per trimmed address the row of the
-- latest delivery date, ties going to the row that sorts last (NULL first).
WITH r AS (SELECT DISTINCT trim(address, ' ') AS address, trim(bytecode, ' ') AS bytecode,
                  CAST(date AS DATE) AS partition_date
           FROM chain_contracts WHERE date BETWEEN '2026-01-01' AND '2026-12-31')
SELECT address, bytecode, partition_date FROM r
QUALIFY row_number() OVER (PARTITION BY address
                           ORDER BY partition_date DESC, bytecode DESC NULLS LAST) = 1
