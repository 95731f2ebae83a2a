-- Seconds between each block number (2026 deliveries) and the previous number present.
WITH bc AS (SELECT CAST(date AS DATE) AS partition_date, number, trim(hash, ' ') AS hash, trim(miner, ' ') AS miner, difficulty, total_difficulty, size, gas_limit, gas_used, base_fee_per_gas, transaction_count, timestamp AS ts
  FROM (SELECT DISTINCT date, number, hash, miner, difficulty, total_difficulty, size, gas_limit, gas_used, base_fee_per_gas, transaction_count, timestamp
        FROM chain_blocks WHERE date BETWEEN '2026-01-01' AND '2026-12-31') r),
n AS (SELECT number, min(ts) AS t FROM bc GROUP BY number),
l AS (SELECT number, lag(number) OVER (ORDER BY number) AS prev_number, t - lag(t) OVER (ORDER BY number) AS seconds FROM n)
SELECT number, prev_number, number - prev_number AS number_gap, seconds FROM l WHERE prev_number IS NOT NULL
