-- Mean base fee over each distinct (number, hash, base fee) and the 99 entries before it.
WITH bc AS (SELECT CAST(date AS DATE) AS partition_date, number, trim(hash, ' ') AS hash, trim(miner, ' ') AS miner, difficulty, total_difficulty, size, gas_limit, gas_used, base_fee_per_gas, transaction_count, timestamp AS ts
  FROM (SELECT DISTINCT date, number, hash, miner, difficulty, total_difficulty, size, gas_limit, gas_used, base_fee_per_gas, transaction_count, timestamp
        FROM chain_blocks WHERE date BETWEEN '2026-01-01' AND '2026-12-31') r),
e AS (SELECT DISTINCT number, hash, base_fee_per_gas FROM bc)
SELECT number, hash, base_fee_per_gas, avg(base_fee_per_gas) OVER w AS avg_base_fee_100,
       CAST(count(*) OVER w AS INT) AS window_rows
FROM e
WINDOW w AS (ORDER BY number, hash, base_fee_per_gas NULLS FIRST ROWS BETWEEN 99 PRECEDING AND CURRENT ROW)
