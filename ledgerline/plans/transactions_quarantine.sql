-- Every clean 2026 transaction row with the names of the transaction rules it breaks.
WITH tc AS (SELECT trim(hash, ' ') AS hash, nonce AS num_sender_prior_transactions, trim(from_address, ' ') AS from_address, trim(to_address, ' ') AS to_address, value, gas, gas_price, receipt_gas_used, max_priority_fee_per_gas, max_fee_per_gas, transaction_type, receipt_status, trim(receipt_contract_address, ' ') AS receipt_contract_address, trim(block_hash, ' ') AS block_hash
  FROM (SELECT DISTINCT hash, nonce, from_address, to_address, value, gas, gas_price, receipt_gas_used, max_priority_fee_per_gas, max_fee_per_gas, transaction_type, receipt_status, receipt_contract_address, block_hash FROM chain_txs WHERE date BETWEEN '2026-01-01' AND '2026-12-31') r)
SELECT *,
       list_filter([CASE WHEN num_sender_prior_transactions < 0 THEN 'negative_num_sender_prior_transactions' END,
                    CASE WHEN value <= 0 THEN 'non_positive_value_violations' END,
                    CASE WHEN max_fee_per_gas < max_priority_fee_per_gas THEN 'priority_fee_exceeds_total_fee_violations' END],
                   lambda x: x IS NOT NULL) AS broken_rules
FROM tc
