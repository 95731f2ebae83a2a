-- Clean block rows of 2026 with repeats removed after conversion.
SELECT DISTINCT CAST(date AS DATE) AS partition_date, number, trim(hash, ' ') AS hash,
       trim(miner, ' ') AS miner, difficulty, total_difficulty, size, gas_limit, gas_used,
       base_fee_per_gas, transaction_count, make_timestamp(timestamp * 1000000) AS timestamp
FROM chain_blocks WHERE date BETWEEN '2026-01-01' AND '2026-12-31'
