-- Per UTC day and validator (2026 deliveries): blocks, in-turn blocks and share of the day.
WITH bc AS (SELECT CAST(date AS DATE) AS partition_date, number, trim(hash, ' ') AS hash, trim(miner, ' ') AS miner, difficulty, total_difficulty, size, gas_limit, gas_used, base_fee_per_gas, transaction_count, timestamp AS ts
  FROM (SELECT DISTINCT date, number, hash, miner, difficulty, total_difficulty, size, gas_limit, gas_used, base_fee_per_gas, transaction_count, timestamp
        FROM chain_blocks WHERE date BETWEEN '2026-01-01' AND '2026-12-31') r),
b AS (SELECT DISTINCT number, hash, ts, gas_used, gas_limit, base_fee_per_gas, miner, difficulty
      FROM bc WHERE miner IS NOT NULL),
m AS (SELECT DATE '1970-01-01' + CAST(floor(ts / 86400) AS INT) AS block_date, miner, count(*) AS blocks,
             count(*) FILTER (WHERE difficulty = 2.0) AS in_turn_blocks FROM b GROUP BY 1, 2)
SELECT *, blocks / sum(blocks) OVER (PARTITION BY block_date) AS share FROM m
