-- Clean blocks of 2026 breaking each block rule; NULL operands never count.
SELECT count(*) FILTER (WHERE transaction_count < 0) AS transaction_count_violations,
       count(*) FILTER (WHERE gas_used > gas_limit) AS gas_used_exceeds_limit_violations,
       count(*) FILTER (WHERE base_fee_per_gas > gas_used) AS base_fee_exceeds_gas_used_violations
FROM (SELECT DISTINCT date, number, hash, miner, difficulty, total_difficulty, size, gas_limit,
             gas_used, base_fee_per_gas, transaction_count, timestamp
      FROM chain_blocks WHERE date BETWEEN '2026-01-01' AND '2026-12-31') raw
