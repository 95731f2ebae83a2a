-- The 100 receivers of 2026 with the most receipt gas, ties by address.
WITH tc AS (SELECT trim(hash, ' ') AS hash, nonce AS num_sender_prior_transactions, trim(from_address, ' ') AS from_address, trim(to_address, ' ') AS to_address, value, gas, gas_price, receipt_gas_used, max_priority_fee_per_gas, max_fee_per_gas, transaction_type, receipt_status, trim(receipt_contract_address, ' ') AS receipt_contract_address, trim(block_hash, ' ') AS block_hash
  FROM (SELECT DISTINCT hash, nonce, from_address, to_address, value, gas, gas_price, receipt_gas_used, max_priority_fee_per_gas, max_fee_per_gas, transaction_type, receipt_status, receipt_contract_address, block_hash FROM chain_txs WHERE date BETWEEN '2026-01-01' AND '2026-12-31') r),
e AS (SELECT DISTINCT hash, block_hash, to_address, receipt_gas_used FROM tc WHERE to_address IS NOT NULL),
g AS (SELECT to_address, CAST(coalesce(sum(receipt_gas_used), 0) AS BIGINT) AS total_gas FROM e GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total_gas DESC, to_address) AS INT) AS rank, to_address, total_gas
FROM g QUALIFY rank <= 100
