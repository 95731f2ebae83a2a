-- Fees of 2026 transactions per UTC day and validator of their blocks.
WITH t AS (SELECT DISTINCT trim(hash, ' ') AS hash, trim(block_hash, ' ') AS block_hash,
                  CAST(receipt_gas_used AS HUGEINT) AS gas, gas_price
           FROM chain_txs WHERE date BETWEEN '2026-01-01' AND '2026-12-31'
             AND receipt_gas_used IS NOT NULL AND gas_price IS NOT NULL),
r AS (SELECT DISTINCT date, number, trim(hash, ' ') AS hash, trim(miner, ' ') AS miner, difficulty,
             total_difficulty, size, gas_limit, gas_used, base_fee_per_gas, transaction_count, timestamp
      FROM chain_blocks),
b AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY number, hash ORDER BY date DESC,
        miner DESC NULLS LAST, difficulty DESC NULLS LAST, total_difficulty DESC NULLS LAST,
        size DESC NULLS LAST, gas_limit DESC NULLS LAST, gas_used DESC NULLS LAST,
        base_fee_per_gas DESC NULLS LAST, transaction_count DESC NULLS LAST, timestamp DESC) = 1)
SELECT DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INT) AS block_date, miner,
       count(*) AS transactions, CAST(sum(gas * gas_price) AS DECIMAL(38, 0)) AS fees,
       CAST(coalesce(sum(gas * base_fee_per_gas), 0) AS DECIMAL(38, 0)) AS base_fees,
       CAST(coalesce(sum(gas * (gas_price - base_fee_per_gas)), 0) AS DECIMAL(38, 0)) AS tips
FROM t JOIN b ON t.block_hash = b.hash GROUP BY 1, 2
