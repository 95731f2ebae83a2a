-- Per UTC day: addresses first seen that day (over all rows) and the running total.
WITH a AS (SELECT trim(from_address, ' ') AS addr, block_timestamp AS ts FROM chain_txs
           UNION ALL SELECT trim(to_address, ' '), block_timestamp FROM chain_txs),
f AS (SELECT addr, DATE '1970-01-01' + CAST(floor(min(ts) / 86400) AS INT) AS d FROM a WHERE addr IS NOT NULL GROUP BY addr),
n AS (SELECT d, count(*) AS new_addresses FROM f GROUP BY d)
SELECT d AS block_date, new_addresses, sum(new_addresses) OVER (ORDER BY d) AS cumulative_addresses FROM n
