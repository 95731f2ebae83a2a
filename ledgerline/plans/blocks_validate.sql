-- Verdict of the block gate for 2026: the first rule (in order) with violations, if any.
WITH c AS (
  SELECT count(*) FILTER (WHERE transaction_count < 0) AS r1,
         count(*) FILTER (WHERE gas_used > gas_limit) AS r2,
         count(*) FILTER (WHERE base_fee_per_gas > gas_used) AS r3
  FROM (SELECT DISTINCT date, number, hash, miner, difficulty, total_difficulty, size,
               gas_limit, gas_used, base_fee_per_gas, transaction_count, timestamp
        FROM chain_blocks WHERE date BETWEEN '2026-01-01' AND '2026-12-31') raw
)
SELECT 'blocks' AS table_name, (r1 = 0 AND r2 = 0 AND r3 = 0) AS passed,
       CASE WHEN r1 > 0 THEN 'transaction_count_violations'
            WHEN r2 > 0 THEN 'gas_used_exceeds_limit_violations'
            WHEN r3 > 0 THEN 'base_fee_exceeds_gas_used_violations' END AS failed_check,
       CASE WHEN r1 > 0 THEN r1 WHEN r2 > 0 THEN r2 WHEN r3 > 0 THEN r3 END AS violations
FROM c
