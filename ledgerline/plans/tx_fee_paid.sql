-- Exact fee (receipt gas used x gas price) of each distinct clean transaction of 2026.
WITH tc AS (SELECT trim(hash, ' ') AS hash, nonce AS num_sender_prior_transactions, trim(from_address, ' ') AS from_address, trim(to_address, ' ') AS to_address, value, gas, gas_price, receipt_gas_used, max_priority_fee_per_gas, max_fee_per_gas, transaction_type, receipt_status, trim(receipt_contract_address, ' ') AS receipt_contract_address, trim(block_hash, ' ') AS block_hash
  FROM (SELECT DISTINCT hash, nonce, from_address, to_address, value, gas, gas_price, receipt_gas_used, max_priority_fee_per_gas, max_fee_per_gas, transaction_type, receipt_status, receipt_contract_address, block_hash FROM chain_txs WHERE date BETWEEN '2026-01-01' AND '2026-12-31') r)
SELECT DISTINCT hash, block_hash, from_address, receipt_gas_used, gas_price,
       CAST(CAST(receipt_gas_used AS DECIMAL(38, 0)) * gas_price AS DECIMAL(38, 0)) AS fee
FROM tc
