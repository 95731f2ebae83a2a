-- Gas of 2026 transactions per UTC day, validator and type of their blocks, with all subtotals.
WITH t AS (SELECT DISTINCT trim(hash, ' ') AS hash, trim(block_hash, ' ') AS block_hash, receipt_gas_used, transaction_type
           FROM chain_txs WHERE date BETWEEN '2026-01-01' AND '2026-12-31'),
r AS (SELECT DISTINCT date, number, trim(hash, ' ') AS hash, trim(miner, ' ') AS miner, difficulty,
             total_difficulty, size, gas_limit, gas_used, base_fee_per_gas, transaction_count, timestamp
      FROM chain_blocks),
b AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY number, hash ORDER BY date DESC,
        miner DESC NULLS LAST, difficulty DESC NULLS LAST, total_difficulty DESC NULLS LAST,
        size DESC NULLS LAST, gas_limit DESC NULLS LAST, gas_used DESC NULLS LAST,
        base_fee_per_gas DESC NULLS LAST, transaction_count DESC NULLS LAST, timestamp DESC) = 1),
j AS (SELECT DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INT) AS block_date, miner, transaction_type,
             coalesce(receipt_gas_used, 0) AS gas
      FROM t JOIN b ON t.block_hash = b.hash),
g AS (SELECT block_date, miner, transaction_type, false AS all_dates, false AS all_miners, false AS all_types,
             count(*) AS transactions, sum(gas) AS gas_used FROM j GROUP BY 1, 2, 3
      UNION ALL SELECT block_date, miner, NULL, false, false, true, count(*), sum(gas) FROM j GROUP BY 1, 2
      UNION ALL SELECT block_date, NULL, transaction_type, false, true, false, count(*), sum(gas) FROM j GROUP BY 1, 3
      UNION ALL SELECT NULL, miner, transaction_type, true, false, false, count(*), sum(gas) FROM j GROUP BY 2, 3
      UNION ALL SELECT block_date, NULL, NULL, false, true, true, count(*), sum(gas) FROM j GROUP BY 1
      UNION ALL SELECT NULL, miner, NULL, true, false, true, count(*), sum(gas) FROM j GROUP BY 2
      UNION ALL SELECT NULL, NULL, transaction_type, true, true, false, count(*), sum(gas) FROM j GROUP BY 3
      UNION ALL SELECT NULL, NULL, NULL, true, true, true, count(*), sum(gas) FROM j HAVING count(*) > 0)
SELECT block_date, miner, transaction_type, all_dates, all_miners, all_types, transactions,
       CAST(gas_used AS BIGINT) AS gas_used FROM g
