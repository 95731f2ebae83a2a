-- Unbroken runs of blocks that used 60 % of their gas limit, and the transactions within them.
WITH n AS (SELECT number, min(timestamp) AS moment, coalesce(bool_or(gas_used >= CAST(0.6 AS DOUBLE) * gas_limit), false) AS congested
           FROM chain_blocks GROUP BY number),
o AS (SELECT *, row_number() OVER (ORDER BY number) - row_number() OVER (PARTITION BY congested ORDER BY number) AS run FROM n),
p AS (SELECT min(number) AS first_number, max(number) AS last_number, min(moment) AS s, max(moment) AS e, count(*) AS blocks
      FROM o WHERE congested GROUP BY run),
t AS (SELECT DISTINCT first_number, trim(hash, ' ') AS hash, trim(from_address, ' ') AS from_address, gas_price
      FROM p JOIN chain_txs ON block_timestamp BETWEEN s AND e)
SELECT p.first_number, last_number, make_timestamp(s * 1000000) AS start_time, make_timestamp(e * 1000000) AS end_time,
       blocks, count(DISTINCT hash) AS transactions, count(DISTINCT from_address) AS senders, avg(gas_price) AS avg_gas_price
FROM p LEFT JOIN t ON p.first_number = t.first_number GROUP BY 1, 2, 3, 4, 5
