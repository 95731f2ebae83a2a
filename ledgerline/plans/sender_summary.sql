-- Per sender over distinct raw 2026 entries: transactions, failures, value, block span.
WITH e AS (SELECT DISTINCT trim(hash, ' ') AS h, trim(block_hash, ' ') AS bh,
                  trim(from_address, ' ') AS from_address, value, receipt_status, block_number
           FROM chain_txs WHERE date BETWEEN '2026-01-01' AND '2026-12-31')
SELECT from_address, count(*) AS transactions, count(*) FILTER (WHERE receipt_status = 0) AS failed,
       sum(value) AS total_value, min(block_number) AS first_block, max(block_number) AS last_block
FROM e GROUP BY from_address
