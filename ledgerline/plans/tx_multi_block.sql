-- Transaction hashes (all dates) recorded in two or more distinct blocks.
WITH tc AS (SELECT trim(hash, ' ') AS hash, nonce AS num_sender_prior_transactions, trim(from_address, ' ') AS from_address, trim(to_address, ' ') AS to_address, value, gas, gas_price, receipt_gas_used, max_priority_fee_per_gas, max_fee_per_gas, transaction_type, receipt_status, trim(receipt_contract_address, ' ') AS receipt_contract_address, trim(block_hash, ' ') AS block_hash
  FROM (SELECT DISTINCT hash, nonce, from_address, to_address, value, gas, gas_price, receipt_gas_used, max_priority_fee_per_gas, max_fee_per_gas, transaction_type, receipt_status, receipt_contract_address, block_hash FROM chain_txs) r)
SELECT hash, count(DISTINCT block_hash) AS block_count,
       list_sort(list(DISTINCT block_hash) FILTER (WHERE block_hash IS NOT NULL)) AS block_hashes
FROM tc GROUP BY hash HAVING count(DISTINCT block_hash) >= 2
