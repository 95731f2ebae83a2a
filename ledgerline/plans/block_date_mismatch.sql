-- Blocks of 2026 whose delivery date differs from the UTC date of their timestamp.
WITH bc AS (SELECT CAST(date AS DATE) AS partition_date, number, trim(hash, ' ') AS hash, trim(miner, ' ') AS miner, difficulty, total_difficulty, size, gas_limit, gas_used, base_fee_per_gas, transaction_count, timestamp AS ts
  FROM (SELECT DISTINCT date, number, hash, miner, difficulty, total_difficulty, size, gas_limit, gas_used, base_fee_per_gas, transaction_count, timestamp
        FROM chain_blocks WHERE date BETWEEN '2026-01-01' AND '2026-12-31') r),
d AS (SELECT DISTINCT number, hash, partition_date, DATE '1970-01-01' + CAST(floor(ts / 86400) AS INT) AS block_date FROM bc)
SELECT number, hash, partition_date, block_date, partition_date - block_date AS lag_days
FROM d WHERE partition_date <> block_date
