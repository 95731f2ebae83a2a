-- Per partition date of 2026: blocks, blocks with the fee metric and its min, mean, max.
WITH bc AS (SELECT CAST(date AS DATE) AS partition_date, number, trim(hash, ' ') AS hash, trim(miner, ' ') AS miner, difficulty, total_difficulty, size, gas_limit, gas_used, base_fee_per_gas, transaction_count, timestamp AS ts
  FROM (SELECT DISTINCT date, number, hash, miner, difficulty, total_difficulty, size, gas_limit, gas_used, base_fee_per_gas, transaction_count, timestamp
        FROM chain_blocks WHERE date BETWEEN '2026-01-01' AND '2026-12-31') r),
e AS (SELECT partition_date, round(CAST(CAST(CAST(base_fee_per_gas AS DOUBLE) * transaction_count
                 / NULLIF(gas_used, 0) * 100 AS VARCHAR) AS DECIMAL(38, 20)), 2)::DOUBLE AS m FROM bc)
SELECT partition_date, count(*) AS blocks, count(m) AS with_metric, min(m) AS min_fee_pct,
       avg(m) AS avg_fee_pct, max(m) AS max_fee_pct
FROM e GROUP BY partition_date
