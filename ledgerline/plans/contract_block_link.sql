-- Distinct (trimmed address, block_number) of contract rows whose block number is NULL or
-- matches no exported block.
SELECT DISTINCT trim(address, ' ') AS address, block_number FROM chain_contracts
WHERE block_number IS NULL
   OR block_number NOT IN (SELECT number FROM chain_blocks WHERE number IS NOT NULL)
