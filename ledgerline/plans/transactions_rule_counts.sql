-- Clean transactions of 2026 breaking each transaction rule (zero value breaks, NaN not).
SELECT count(*) FILTER (WHERE nonce < 0) AS negative_num_sender_prior_transactions,
       count(*) FILTER (WHERE value <= 0) AS non_positive_value_violations,
       count(*) FILTER (WHERE max_fee_per_gas < max_priority_fee_per_gas)
         AS priority_fee_exceeds_total_fee_violations
FROM (SELECT DISTINCT hash, nonce, from_address, to_address, value, gas, gas_price,
             receipt_gas_used, max_priority_fee_per_gas, max_fee_per_gas, transaction_type,
             receipt_status, receipt_contract_address, block_hash
      FROM chain_txs WHERE date BETWEEN '2026-01-01' AND '2026-12-31') raw
