-- Runs of absent transaction numbers between two that a sender's transactions carry.
WITH n AS (SELECT DISTINCT trim(from_address, ' ') AS from_address, nonce FROM chain_txs
           WHERE nonce >= 0),
f AS (SELECT *, lead(nonce) OVER (PARTITION BY from_address ORDER BY nonce) AS following FROM n)
SELECT from_address, nonce + 1 AS first_missing, following - 1 AS last_missing,
       following - nonce - 1 AS missing
FROM f WHERE following > nonce + 1
