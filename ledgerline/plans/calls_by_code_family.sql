-- Per distinct contract code: calls from clean 2026 transactions, callers, contracts called.
WITH tc AS (SELECT trim(hash, ' ') AS hash, nonce AS num_sender_prior_transactions, trim(from_address, ' ') AS from_address, trim(to_address, ' ') AS to_address, value, gas, gas_price, receipt_gas_used, max_priority_fee_per_gas, max_fee_per_gas, transaction_type, receipt_status, trim(receipt_contract_address, ' ') AS receipt_contract_address, trim(block_hash, ' ') AS block_hash
  FROM (SELECT DISTINCT hash, nonce, from_address, to_address, value, gas, gas_price, receipt_gas_used, max_priority_fee_per_gas, max_fee_per_gas, transaction_type, receipt_status, receipt_contract_address, block_hash FROM chain_txs WHERE date BETWEEN '2026-01-01' AND '2026-12-31') r), cc AS (SELECT trim(address, ' ') AS address, trim(bytecode, ' ') AS bytecode FROM (SELECT DISTINCT address, bytecode FROM chain_contracts) r),
e AS (SELECT DISTINCT hash, block_hash, from_address, to_address FROM tc WHERE to_address IS NOT NULL),
k AS (SELECT DISTINCT address, sha256(bytecode) AS code_hash FROM cc WHERE bytecode IS NOT NULL)
SELECT code_hash, count(*) AS calls, count(DISTINCT from_address) AS callers,
       count(DISTINCT to_address) AS contracts_called
FROM e JOIN k ON e.to_address = k.address GROUP BY code_hash
