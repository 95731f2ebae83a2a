-- Every enriched 2026 block row with the names of the block rules it breaks, in rule order.
WITH bc AS (SELECT CAST(date AS DATE) AS partition_date, number, trim(hash, ' ') AS hash, trim(miner, ' ') AS miner, difficulty, total_difficulty, size, gas_limit, gas_used, base_fee_per_gas, transaction_count, make_timestamp(timestamp * 1000000) AS timestamp
  FROM (SELECT DISTINCT date, number, hash, miner, difficulty, total_difficulty, size, gas_limit, gas_used, base_fee_per_gas, transaction_count, timestamp
        FROM chain_blocks WHERE date BETWEEN '2026-01-01' AND '2026-12-31') r)
SELECT *,
       round(CAST(CAST(CAST(base_fee_per_gas AS DOUBLE) * transaction_count / NULLIF(gas_used, 0) * 100
                       AS VARCHAR) AS DECIMAL(38, 20)), 2)::DOUBLE AS min_transaction_fee_percent,
       list_filter([CASE WHEN transaction_count < 0 THEN 'transaction_count_violations' END,
                    CASE WHEN gas_used > gas_limit THEN 'gas_used_exceeds_limit_violations' END,
                    CASE WHEN base_fee_per_gas > gas_used THEN 'base_fee_exceeds_gas_used_violations' END],
                   lambda x: x IS NOT NULL) AS broken_rules
FROM bc
