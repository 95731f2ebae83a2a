-- Per UTC day and receiver over distinct raw 2026 entries: transactions, failures, value.
WITH e AS (SELECT DISTINCT trim(hash, ' ') AS h, trim(block_hash, ' ') AS bh,
                  trim(to_address, ' ') AS to_address, value, receipt_status, block_timestamp
           FROM chain_txs WHERE date BETWEEN '2026-01-01' AND '2026-12-31' AND to_address IS NOT NULL)
SELECT DATE '1970-01-01' + CAST(floor(block_timestamp / 86400) AS INT) AS block_date, to_address, count(*) AS transactions,
       count(*) FILTER (WHERE receipt_status = 0) AS failed, sum(value) AS total_value
FROM e GROUP BY 1, 2
