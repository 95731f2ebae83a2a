-- Per table for 2026: gate verdict, first failed rule and its count, and rows written.
WITH b AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE transaction_count < 0) AS r1,
         count(*) FILTER (WHERE gas_used > gas_limit) AS r2,
         count(*) FILTER (WHERE base_fee_per_gas > gas_used) AS r3
  FROM (SELECT DISTINCT date, number, hash, miner, difficulty, total_difficulty, size, gas_limit,
               gas_used, base_fee_per_gas, transaction_count, timestamp
        FROM chain_blocks WHERE date BETWEEN '2026-01-01' AND '2026-12-31') x),
t AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE nonce < 0) AS r1,
         count(*) FILTER (WHERE value <= 0) AS r2,
         count(*) FILTER (WHERE max_fee_per_gas < max_priority_fee_per_gas) AS r3
  FROM (SELECT DISTINCT hash, nonce, from_address, to_address, value, gas, gas_price,
               receipt_gas_used, max_priority_fee_per_gas, max_fee_per_gas, transaction_type,
               receipt_status, receipt_contract_address, block_hash
        FROM chain_txs WHERE date BETWEEN '2026-01-01' AND '2026-12-31') x),
c AS (
  SELECT count(*) AS n FROM (SELECT DISTINCT address, bytecode FROM chain_contracts
                             WHERE date BETWEEN '2026-01-01' AND '2026-12-31') x)
SELECT 'blocks' AS table_name, (r1 = 0 AND r2 = 0 AND r3 = 0) AS passed,
       CASE WHEN r1 > 0 THEN 'transaction_count_violations'
            WHEN r2 > 0 THEN 'gas_used_exceeds_limit_violations'
            WHEN r3 > 0 THEN 'base_fee_exceeds_gas_used_violations' END AS failed_check,
       CASE WHEN r1 > 0 THEN r1 WHEN r2 > 0 THEN r2 WHEN r3 > 0 THEN r3 END AS violations,
       CASE WHEN r1 = 0 AND r2 = 0 AND r3 = 0 THEN n ELSE 0 END AS rows_written
FROM b
UNION ALL
SELECT 'transactions', (r1 = 0 AND r2 = 0 AND r3 = 0),
       CASE WHEN r1 > 0 THEN 'negative_num_sender_prior_transactions'
            WHEN r2 > 0 THEN 'non_positive_value_violations'
            WHEN r3 > 0 THEN 'priority_fee_exceeds_total_fee_violations' END,
       CASE WHEN r1 > 0 THEN r1 WHEN r2 > 0 THEN r2 WHEN r3 > 0 THEN r3 END,
       CASE WHEN r1 = 0 AND r2 = 0 AND r3 = 0 THEN n ELSE 0 END
FROM t
UNION ALL
SELECT 'contracts', TRUE, NULL, NULL, n FROM c
