-- (sender, nonce) pairs (all dates) carried by two or more distinct transaction hashes.
WITH tc AS (SELECT trim(hash, ' ') AS hash, nonce AS num_sender_prior_transactions, trim(from_address, ' ') AS from_address, trim(to_address, ' ') AS to_address, value, gas, gas_price, receipt_gas_used, max_priority_fee_per_gas, max_fee_per_gas, transaction_type, receipt_status, trim(receipt_contract_address, ' ') AS receipt_contract_address, trim(block_hash, ' ') AS block_hash
  FROM (SELECT DISTINCT hash, nonce, from_address, to_address, value, gas, gas_price, receipt_gas_used, max_priority_fee_per_gas, max_fee_per_gas, transaction_type, receipt_status, receipt_contract_address, block_hash FROM chain_txs) r)
SELECT from_address, num_sender_prior_transactions, count(DISTINCT hash) AS hash_count,
       list_sort(list(DISTINCT hash)) AS hashes
FROM tc WHERE from_address IS NOT NULL AND num_sender_prior_transactions IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT hash) >= 2
