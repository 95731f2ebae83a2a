-- Distinct raw block rows of 2026 (date included), then typed; text loses U+0020 padding.
SELECT CAST(date AS DATE) AS partition_date, number, trim(hash, ' ') AS hash,
       trim(miner, ' ') AS miner, difficulty, total_difficulty, size, gas_limit, gas_used,
       base_fee_per_gas, transaction_count, make_timestamp(timestamp * 1000000) AS timestamp
FROM (
  SELECT DISTINCT date, number, hash, miner, difficulty, total_difficulty, size, gas_limit,
         gas_used, base_fee_per_gas, transaction_count, timestamp
  FROM chain_blocks WHERE date BETWEEN '2026-01-01' AND '2026-12-31'
) raw
