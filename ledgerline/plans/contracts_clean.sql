-- Distinct raw (address, bytecode) of 2026, then trimmed of U+0020.
SELECT trim(address, ' ') AS address, trim(bytecode, ' ') AS bytecode
FROM (SELECT DISTINCT address, bytecode FROM chain_contracts
      WHERE date BETWEEN '2026-01-01' AND '2026-12-31') raw
