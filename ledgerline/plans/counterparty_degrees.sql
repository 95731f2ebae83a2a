-- Per address over distinct clean 2026 entries: counterparties and transactions per side.
WITH tc AS (SELECT trim(hash, ' ') AS hash, nonce AS num_sender_prior_transactions, trim(from_address, ' ') AS from_address, trim(to_address, ' ') AS to_address, value, gas, gas_price, receipt_gas_used, max_priority_fee_per_gas, max_fee_per_gas, transaction_type, receipt_status, trim(receipt_contract_address, ' ') AS receipt_contract_address, trim(block_hash, ' ') AS block_hash
  FROM (SELECT DISTINCT hash, nonce, from_address, to_address, value, gas, gas_price, receipt_gas_used, max_priority_fee_per_gas, max_fee_per_gas, transaction_type, receipt_status, receipt_contract_address, block_hash FROM chain_txs WHERE date BETWEEN '2026-01-01' AND '2026-12-31') r),
e AS (SELECT DISTINCT hash, block_hash, from_address, to_address FROM tc
      WHERE from_address IS NOT NULL AND to_address IS NOT NULL),
o AS (SELECT from_address AS address, count(DISTINCT to_address) AS out_degree, count(*) AS out_tx FROM e GROUP BY 1),
i AS (SELECT to_address AS address, count(DISTINCT from_address) AS in_degree, count(*) AS in_tx FROM e GROUP BY 1)
SELECT coalesce(o.address, i.address) AS address, coalesce(out_degree, 0) AS out_degree,
       coalesce(in_degree, 0) AS in_degree, coalesce(out_tx, 0) AS out_tx, coalesce(in_tx, 0) AS in_tx
FROM o FULL JOIN i ON o.address = i.address
