-- Blocks of 2026 delivered under two or more partition dates.
WITH bc AS (SELECT CAST(date AS DATE) AS partition_date, number, trim(hash, ' ') AS hash, trim(miner, ' ') AS miner, difficulty, total_difficulty, size, gas_limit, gas_used, base_fee_per_gas, transaction_count, timestamp AS ts
  FROM (SELECT DISTINCT date, number, hash, miner, difficulty, total_difficulty, size, gas_limit, gas_used, base_fee_per_gas, transaction_count, timestamp
        FROM chain_blocks WHERE date BETWEEN '2026-01-01' AND '2026-12-31') r)
SELECT number, hash, count(DISTINCT partition_date) AS partitions,
       min(partition_date) AS first_partition_date, max(partition_date) AS last_partition_date
FROM bc WHERE hash IS NOT NULL GROUP BY number, hash HAVING count(DISTINCT partition_date) >= 2
