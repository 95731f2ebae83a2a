-- Per creating address (all dates): contracts created, those with code, distinct codes.
WITH tc AS (SELECT trim(hash, ' ') AS hash, nonce AS num_sender_prior_transactions, trim(from_address, ' ') AS from_address, trim(to_address, ' ') AS to_address, value, gas, gas_price, receipt_gas_used, max_priority_fee_per_gas, max_fee_per_gas, transaction_type, receipt_status, trim(receipt_contract_address, ' ') AS receipt_contract_address, trim(block_hash, ' ') AS block_hash
  FROM (SELECT DISTINCT hash, nonce, from_address, to_address, value, gas, gas_price, receipt_gas_used, max_priority_fee_per_gas, max_fee_per_gas, transaction_type, receipt_status, receipt_contract_address, block_hash FROM chain_txs) r), cc AS (SELECT trim(address, ' ') AS address, trim(bytecode, ' ') AS bytecode FROM (SELECT DISTINCT address, bytecode FROM chain_contracts) r),
cr AS (SELECT DISTINCT from_address, receipt_contract_address AS address FROM tc
       WHERE receipt_contract_address IS NOT NULL),
k AS (SELECT DISTINCT address, bytecode FROM cc WHERE bytecode IS NOT NULL AND bytecode <> '0x')
SELECT from_address, count(DISTINCT cr.address) AS created,
       count(DISTINCT k.address) AS with_code, count(DISTINCT k.bytecode) AS code_variants
FROM cr LEFT JOIN k ON cr.address = k.address GROUP BY from_address
