-- Per UTC day of block time (2026 deliveries): blocks, transactions, gas, base fee, senders.
WITH bc AS (SELECT CAST(date AS DATE) AS partition_date, number, trim(hash, ' ') AS hash, trim(miner, ' ') AS miner, difficulty, total_difficulty, size, gas_limit, gas_used, base_fee_per_gas, transaction_count, timestamp AS ts
  FROM (SELECT DISTINCT date, number, hash, miner, difficulty, total_difficulty, size, gas_limit, gas_used, base_fee_per_gas, transaction_count, timestamp
        FROM chain_blocks WHERE date BETWEEN '2026-01-01' AND '2026-12-31') r), tc AS (SELECT trim(hash, ' ') AS hash, nonce AS num_sender_prior_transactions, trim(from_address, ' ') AS from_address, trim(to_address, ' ') AS to_address, value, gas, gas_price, receipt_gas_used, max_priority_fee_per_gas, max_fee_per_gas, transaction_type, receipt_status, trim(receipt_contract_address, ' ') AS receipt_contract_address, trim(block_hash, ' ') AS block_hash
  FROM (SELECT DISTINCT hash, nonce, from_address, to_address, value, gas, gas_price, receipt_gas_used, max_priority_fee_per_gas, max_fee_per_gas, transaction_type, receipt_status, receipt_contract_address, block_hash FROM chain_txs WHERE date BETWEEN '2026-01-01' AND '2026-12-31') r),
b AS (SELECT DISTINCT number, hash, ts, gas_used, gas_limit, base_fee_per_gas, miner, difficulty FROM bc),
bd AS (SELECT *, DATE '1970-01-01' + CAST(floor(ts / 86400) AS INT) AS d FROM b),
pd AS (SELECT d, count(*) AS blocks, sum(gas_used) AS gas_used, avg(base_fee_per_gas) AS avg_base_fee FROM bd GROUP BY d),
t AS (SELECT DISTINCT * FROM tc),
td AS (SELECT x.d, count(DISTINCT t.hash) AS transactions, count(DISTINCT t.from_address) AS senders
       FROM t JOIN (SELECT DISTINCT hash, d FROM bd) x ON t.block_hash = x.hash GROUP BY x.d)
SELECT pd.d AS block_date, blocks, coalesce(transactions, 0) AS transactions, gas_used, avg_base_fee,
       coalesce(senders, 0) AS senders
FROM pd LEFT JOIN td ON pd.d = td.d
