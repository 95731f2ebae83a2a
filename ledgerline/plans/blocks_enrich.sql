-- Clean blocks of 2026 plus base fee x transaction count / gas used x 100, rounded half up.
SELECT *, round(CAST(CAST(CAST(base_fee_per_gas AS DOUBLE) * transaction_count
                          / NULLIF(gas_used, 0) * 100 AS VARCHAR) AS DECIMAL(38, 20)), 2)::DOUBLE
          AS min_transaction_fee_percent
FROM (
  SELECT CAST(date AS DATE) AS partition_date, number, trim(hash, ' ') AS hash,
         trim(miner, ' ') AS miner, difficulty, total_difficulty, size, gas_limit, gas_used,
         base_fee_per_gas, transaction_count, make_timestamp(timestamp * 1000000) AS timestamp
  FROM (
    SELECT DISTINCT date, number, hash, miner, difficulty, total_difficulty, size, gas_limit,
           gas_used, base_fee_per_gas, transaction_count, timestamp
    FROM chain_blocks WHERE date BETWEEN '2026-01-01' AND '2026-12-31'
  ) raw
) clean
