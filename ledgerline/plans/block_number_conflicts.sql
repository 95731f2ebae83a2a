-- Block numbers of 2026 with two or more distinct trimmed hashes, sorted by code point.
WITH bc AS (SELECT CAST(date AS DATE) AS partition_date, number, trim(hash, ' ') AS hash, trim(miner, ' ') AS miner, difficulty, total_difficulty, size, gas_limit, gas_used, base_fee_per_gas, transaction_count, timestamp AS ts
  FROM (SELECT DISTINCT date, number, hash, miner, difficulty, total_difficulty, size, gas_limit, gas_used, base_fee_per_gas, transaction_count, timestamp
        FROM chain_blocks WHERE date BETWEEN '2026-01-01' AND '2026-12-31') r)
SELECT number, count(DISTINCT hash) AS hash_count, list_sort(list(DISTINCT hash)) AS hashes
FROM bc WHERE hash IS NOT NULL GROUP BY number HAVING count(DISTINCT hash) >= 2
