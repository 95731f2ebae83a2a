-- Lower-case address forms written with two or more spellings in clean 2026 transactions.
WITH tc AS (SELECT trim(hash, ' ') AS hash, nonce AS num_sender_prior_transactions, trim(from_address, ' ') AS from_address, trim(to_address, ' ') AS to_address, value, gas, gas_price, receipt_gas_used, max_priority_fee_per_gas, max_fee_per_gas, transaction_type, receipt_status, trim(receipt_contract_address, ' ') AS receipt_contract_address, trim(block_hash, ' ') AS block_hash
  FROM (SELECT DISTINCT hash, nonce, from_address, to_address, value, gas, gas_price, receipt_gas_used, max_priority_fee_per_gas, max_fee_per_gas, transaction_type, receipt_status, receipt_contract_address, block_hash FROM chain_txs WHERE date BETWEEN '2026-01-01' AND '2026-12-31') r),
r AS (SELECT row_number() OVER () AS rid, * FROM tc),
v AS (SELECT rid, from_address AS s FROM r WHERE from_address IS NOT NULL
      UNION ALL SELECT rid, to_address FROM r WHERE to_address IS NOT NULL
      UNION ALL SELECT rid, receipt_contract_address FROM r WHERE receipt_contract_address IS NOT NULL)
SELECT translate(s, 'ABCDEF', 'abcdef') AS address_lower, list_sort(list(DISTINCT s)) AS spellings,
       count(DISTINCT rid) AS rows
FROM v GROUP BY 1 HAVING count(DISTINCT s) >= 2
