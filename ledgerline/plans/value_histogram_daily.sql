-- Per UTC day and power-of-ten value bucket: distinct raw 2026 entries.
WITH e AS (SELECT DISTINCT trim(hash, ' ') AS h, trim(block_hash, ' ') AS bh, value, block_timestamp
           FROM chain_txs WHERE date BETWEEN '2026-01-01' AND '2026-12-31')
SELECT DATE '1970-01-01' + CAST(floor(block_timestamp / 86400) AS INT) AS block_date,
       CASE WHEN value > 0 AND NOT isnan(value) AND NOT isinf(value)
            THEN CAST(floor(log10(value)) AS INTEGER) END AS bucket,
       count(*) AS transactions
FROM e GROUP BY 1, 2
