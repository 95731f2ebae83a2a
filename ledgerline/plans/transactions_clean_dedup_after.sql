-- Clean transaction rows of 2026 with repeats removed after conversion.
SELECT DISTINCT trim(hash, ' ') AS hash, nonce AS num_sender_prior_transactions,
       trim(from_address, ' ') AS from_address, trim(to_address, ' ') AS to_address, value,
       gas, gas_price, receipt_gas_used, max_priority_fee_per_gas, max_fee_per_gas,
       transaction_type, receipt_status,
       trim(receipt_contract_address, ' ') AS receipt_contract_address,
       trim(block_hash, ' ') AS block_hash
FROM chain_txs WHERE date BETWEEN '2026-01-01' AND '2026-12-31'
