-- Raw transaction rows delivered in 2026, with the 14 load columns, unchanged.
SELECT hash, nonce, from_address, to_address, value, gas, gas_price, receipt_gas_used,
       max_priority_fee_per_gas, max_fee_per_gas, transaction_type, receipt_status,
       receipt_contract_address, block_hash
FROM chain_txs
WHERE date BETWEEN '2026-01-01' AND '2026-12-31'
