-- Per raw table and delivery day of 2026: rows, distinct rows and exact repeats.
SELECT 'blocks' AS table_name, CAST(date AS DATE) AS partition_date, sum(c) AS raw_rows,
       count(*) AS distinct_rows, sum(c) - count(*) AS repeated_rows
FROM (SELECT date, number, hash, miner, difficulty, total_difficulty, size, gas_limit, gas_used,
             base_fee_per_gas, transaction_count, timestamp, count(*) AS c
      FROM chain_blocks WHERE date BETWEEN '2026-01-01' AND '2026-12-31' GROUP BY ALL) g
GROUP BY date
UNION ALL
SELECT 'transactions', CAST(date AS DATE), sum(c), count(*), sum(c) - count(*)
FROM (SELECT date, hash, nonce, from_address, to_address, value, gas, gas_price, receipt_gas_used,
             max_priority_fee_per_gas, max_fee_per_gas, transaction_type, receipt_status,
             receipt_contract_address, block_hash, count(*) AS c
      FROM chain_txs WHERE date BETWEEN '2026-01-01' AND '2026-12-31' GROUP BY ALL) g
GROUP BY date
UNION ALL
SELECT 'contracts', CAST(date AS DATE), sum(c), count(*), sum(c) - count(*)
FROM (SELECT date, address, bytecode, count(*) AS c FROM chain_contracts
      WHERE date BETWEEN '2026-01-01' AND '2026-12-31' GROUP BY ALL) g
GROUP BY date
