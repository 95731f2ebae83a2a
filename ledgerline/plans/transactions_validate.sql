-- Verdict of the transaction gate for 2026: the first rule (in order) with violations.
WITH c AS (
  SELECT count(*) FILTER (WHERE nonce < 0) AS r1,
         count(*) FILTER (WHERE value <= 0) AS r2,
         count(*) FILTER (WHERE max_fee_per_gas < max_priority_fee_per_gas) AS r3
  FROM (SELECT DISTINCT hash, nonce, from_address, to_address, value, gas, gas_price,
               receipt_gas_used, max_priority_fee_per_gas, max_fee_per_gas, transaction_type,
               receipt_status, receipt_contract_address, block_hash
        FROM chain_txs WHERE date BETWEEN '2026-01-01' AND '2026-12-31') raw
)
SELECT 'transactions' AS table_name, (r1 = 0 AND r2 = 0 AND r3 = 0) AS passed,
       CASE WHEN r1 > 0 THEN 'negative_num_sender_prior_transactions'
            WHEN r2 > 0 THEN 'non_positive_value_violations'
            WHEN r3 > 0 THEN 'priority_fee_exceeds_total_fee_violations' END AS failed_check,
       CASE WHEN r1 > 0 THEN r1 WHEN r2 > 0 THEN r2 WHEN r3 > 0 THEN r3 END AS violations
FROM c
