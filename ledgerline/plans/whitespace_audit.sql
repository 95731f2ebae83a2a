-- Per clean text column of 2026: values with Unicode white space at an end, upper-case hex
-- digits after the 0x prefix, or empty text.
WITH bc AS (SELECT CAST(date AS DATE) AS partition_date, number, trim(hash, ' ') AS hash, trim(miner, ' ') AS miner, difficulty, total_difficulty, size, gas_limit, gas_used, base_fee_per_gas, transaction_count, timestamp AS ts
  FROM (SELECT DISTINCT date, number, hash, miner, difficulty, total_difficulty, size, gas_limit, gas_used, base_fee_per_gas, transaction_count, timestamp
        FROM chain_blocks WHERE date BETWEEN '2026-01-01' AND '2026-12-31') r), tc AS (SELECT trim(hash, ' ') AS hash, nonce AS num_sender_prior_transactions, trim(from_address, ' ') AS from_address, trim(to_address, ' ') AS to_address, value, gas, gas_price, receipt_gas_used, max_priority_fee_per_gas, max_fee_per_gas, transaction_type, receipt_status, trim(receipt_contract_address, ' ') AS receipt_contract_address, trim(block_hash, ' ') AS block_hash
  FROM (SELECT DISTINCT hash, nonce, from_address, to_address, value, gas, gas_price, receipt_gas_used, max_priority_fee_per_gas, max_fee_per_gas, transaction_type, receipt_status, receipt_contract_address, block_hash FROM chain_txs WHERE date BETWEEN '2026-01-01' AND '2026-12-31') r),
cc AS (SELECT trim(address, ' ') AS address, trim(bytecode, ' ') AS bytecode FROM (SELECT DISTINCT address, bytecode FROM chain_contracts WHERE date BETWEEN '2026-01-01' AND '2026-12-31') r)
SELECT 'blocks' AS table_name, 'hash' AS column_name,
       count(*) FILTER (WHERE regexp_matches(hash, '^[\t\n\x0B\f\r\x{85}\pZ]|[\t\n\x0B\f\r\x{85}\pZ]$')) AS untrimmed_rows,
       count(*) FILTER (WHERE regexp_matches(substr(hash, 3), '[A-F]')) AS upper_case_rows,
       count(*) FILTER (WHERE hash = '') AS empty_rows
FROM bc
UNION ALL
SELECT 'blocks' AS table_name, 'miner' AS column_name,
       count(*) FILTER (WHERE regexp_matches(miner, '^[\t\n\x0B\f\r\x{85}\pZ]|[\t\n\x0B\f\r\x{85}\pZ]$')) AS untrimmed_rows,
       count(*) FILTER (WHERE regexp_matches(substr(miner, 3), '[A-F]')) AS upper_case_rows,
       count(*) FILTER (WHERE miner = '') AS empty_rows
FROM bc
UNION ALL
SELECT 'transactions' AS table_name, 'hash' AS column_name,
       count(*) FILTER (WHERE regexp_matches(hash, '^[\t\n\x0B\f\r\x{85}\pZ]|[\t\n\x0B\f\r\x{85}\pZ]$')) AS untrimmed_rows,
       count(*) FILTER (WHERE regexp_matches(substr(hash, 3), '[A-F]')) AS upper_case_rows,
       count(*) FILTER (WHERE hash = '') AS empty_rows
FROM tc
UNION ALL
SELECT 'transactions' AS table_name, 'from_address' AS column_name,
       count(*) FILTER (WHERE regexp_matches(from_address, '^[\t\n\x0B\f\r\x{85}\pZ]|[\t\n\x0B\f\r\x{85}\pZ]$')) AS untrimmed_rows,
       count(*) FILTER (WHERE regexp_matches(substr(from_address, 3), '[A-F]')) AS upper_case_rows,
       count(*) FILTER (WHERE from_address = '') AS empty_rows
FROM tc
UNION ALL
SELECT 'transactions' AS table_name, 'to_address' AS column_name,
       count(*) FILTER (WHERE regexp_matches(to_address, '^[\t\n\x0B\f\r\x{85}\pZ]|[\t\n\x0B\f\r\x{85}\pZ]$')) AS untrimmed_rows,
       count(*) FILTER (WHERE regexp_matches(substr(to_address, 3), '[A-F]')) AS upper_case_rows,
       count(*) FILTER (WHERE to_address = '') AS empty_rows
FROM tc
UNION ALL
SELECT 'transactions' AS table_name, 'receipt_contract_address' AS column_name,
       count(*) FILTER (WHERE regexp_matches(receipt_contract_address, '^[\t\n\x0B\f\r\x{85}\pZ]|[\t\n\x0B\f\r\x{85}\pZ]$')) AS untrimmed_rows,
       count(*) FILTER (WHERE regexp_matches(substr(receipt_contract_address, 3), '[A-F]')) AS upper_case_rows,
       count(*) FILTER (WHERE receipt_contract_address = '') AS empty_rows
FROM tc
UNION ALL
SELECT 'transactions' AS table_name, 'block_hash' AS column_name,
       count(*) FILTER (WHERE regexp_matches(block_hash, '^[\t\n\x0B\f\r\x{85}\pZ]|[\t\n\x0B\f\r\x{85}\pZ]$')) AS untrimmed_rows,
       count(*) FILTER (WHERE regexp_matches(substr(block_hash, 3), '[A-F]')) AS upper_case_rows,
       count(*) FILTER (WHERE block_hash = '') AS empty_rows
FROM tc
UNION ALL
SELECT 'contracts' AS table_name, 'address' AS column_name,
       count(*) FILTER (WHERE regexp_matches(address, '^[\t\n\x0B\f\r\x{85}\pZ]|[\t\n\x0B\f\r\x{85}\pZ]$')) AS untrimmed_rows,
       count(*) FILTER (WHERE regexp_matches(substr(address, 3), '[A-F]')) AS upper_case_rows,
       count(*) FILTER (WHERE address = '') AS empty_rows
FROM cc
UNION ALL
SELECT 'contracts' AS table_name, 'bytecode' AS column_name,
       count(*) FILTER (WHERE regexp_matches(bytecode, '^[\t\n\x0B\f\r\x{85}\pZ]|[\t\n\x0B\f\r\x{85}\pZ]$')) AS untrimmed_rows,
       count(*) FILTER (WHERE regexp_matches(substr(bytecode, 3), '[A-F]')) AS upper_case_rows,
       count(*) FILTER (WHERE bytecode = '') AS empty_rows
FROM cc
