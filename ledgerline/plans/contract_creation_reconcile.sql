-- Addresses created by a transaction but without a contract row, and the reverse (all dates).
WITH tc AS (SELECT trim(hash, ' ') AS hash, nonce AS num_sender_prior_transactions, trim(from_address, ' ') AS from_address, trim(to_address, ' ') AS to_address, value, gas, gas_price, receipt_gas_used, max_priority_fee_per_gas, max_fee_per_gas, transaction_type, receipt_status, trim(receipt_contract_address, ' ') AS receipt_contract_address, trim(block_hash, ' ') AS block_hash
  FROM (SELECT DISTINCT hash, nonce, from_address, to_address, value, gas, gas_price, receipt_gas_used, max_priority_fee_per_gas, max_fee_per_gas, transaction_type, receipt_status, receipt_contract_address, block_hash FROM chain_txs) r),
c AS (SELECT DISTINCT receipt_contract_address AS address FROM tc WHERE receipt_contract_address IS NOT NULL),
k AS (SELECT DISTINCT trim(address, ' ') AS address FROM chain_contracts WHERE address IS NOT NULL)
SELECT address, 'no_contract_row' AS side FROM c WHERE address NOT IN (SELECT address FROM k)
UNION ALL
SELECT address, 'no_creation_tx' FROM k WHERE address NOT IN (SELECT address FROM c)
