-- Per table and delivery day of 2026: rows, rows delivered after the UTC day of their block
-- time, and the greatest such lag in days.
SELECT 'blocks' AS table_name, CAST(date AS DATE) AS partition_date, count(*) AS rows,
       count(*) FILTER (WHERE CAST(date AS DATE) > DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INT)) AS late_rows,
       max(CAST(date AS DATE) - (DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INT)))
         FILTER (WHERE CAST(date AS DATE) > DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INT)) AS max_lag_days
FROM chain_blocks WHERE date BETWEEN '2026-01-01' AND '2026-12-31' GROUP BY date
UNION ALL
SELECT 'transactions', CAST(date AS DATE), count(*),
       count(*) FILTER (WHERE CAST(date AS DATE) > DATE '1970-01-01' + CAST(floor(block_timestamp / 86400) AS INT)),
       max(CAST(date AS DATE) - (DATE '1970-01-01' + CAST(floor(block_timestamp / 86400) AS INT)))
         FILTER (WHERE CAST(date AS DATE) > DATE '1970-01-01' + CAST(floor(block_timestamp / 86400) AS INT))
FROM chain_txs WHERE date BETWEEN '2026-01-01' AND '2026-12-31' GROUP BY date
