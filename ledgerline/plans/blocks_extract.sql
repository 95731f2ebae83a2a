-- Raw block rows delivered in 2026, with the 12 load columns, unchanged.
SELECT date, number, hash, miner, difficulty, total_difficulty, size, gas_limit, gas_used,
       base_fee_per_gas, transaction_count, timestamp
FROM chain_blocks
WHERE date BETWEEN '2026-01-01' AND '2026-12-31'
