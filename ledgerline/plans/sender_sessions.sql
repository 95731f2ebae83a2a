-- Series of each sender's transactions with pauses of at most six hours.
WITH t AS (SELECT DISTINCT trim(from_address, ' ') AS from_address, trim(hash, ' ') AS hash, block_timestamp AS moment FROM chain_txs),
l AS (SELECT *, lag(moment) OVER (PARTITION BY from_address ORDER BY moment) AS before FROM t),
s AS (SELECT *, sum(CASE WHEN before IS NULL OR moment - before > 21600 THEN 1 ELSE 0 END)
                OVER (PARTITION BY from_address ORDER BY moment) AS session FROM l)
SELECT from_address, make_timestamp(min(moment) * 1000000) AS session_start, make_timestamp(max(moment) * 1000000) AS session_end,
       count(DISTINCT hash) AS transactions
FROM s GROUP BY from_address, session
