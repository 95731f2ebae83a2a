-- Per UTC hour of block time (2026 deliveries): blocks, gas used, utilisation, base fee.
WITH bc AS (SELECT CAST(date AS DATE) AS partition_date, number, trim(hash, ' ') AS hash, trim(miner, ' ') AS miner, difficulty, total_difficulty, size, gas_limit, gas_used, base_fee_per_gas, transaction_count, timestamp AS ts
  FROM (SELECT DISTINCT date, number, hash, miner, difficulty, total_difficulty, size, gas_limit, gas_used, base_fee_per_gas, transaction_count, timestamp
        FROM chain_blocks WHERE date BETWEEN '2026-01-01' AND '2026-12-31') r),
b AS (SELECT DISTINCT number, hash, ts, gas_used, gas_limit, base_fee_per_gas, miner, difficulty FROM bc)
SELECT make_timestamp((ts - ts % 3600) * 1000000) AS window_start, count(*) AS blocks,
       sum(gas_used) AS gas_used,
       CAST(sum(gas_used) FILTER (WHERE gas_used IS NOT NULL AND gas_limit IS NOT NULL) AS DOUBLE)
         / NULLIF(sum(gas_limit) FILTER (WHERE gas_used IS NOT NULL AND gas_limit IS NOT NULL), 0) AS utilisation,
       avg(base_fee_per_gas) AS avg_base_fee
FROM b GROUP BY 1
