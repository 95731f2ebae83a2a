-- Every span of a sender's transactions to one receiver in one block (2026 deliveries), with
-- the other senders' transactions strictly inside it.
WITH e AS (SELECT DISTINCT trim(hash, ' ') AS hash, trim(block_hash, ' ') AS block_hash,
                  trim(from_address, ' ') AS from_address, trim(to_address, ' ') AS to_address,
                  transaction_index AS i
           FROM chain_txs WHERE date BETWEEN '2026-01-01' AND '2026-12-31'
             AND block_hash IS NOT NULL AND to_address IS NOT NULL),
s AS (SELECT block_hash, to_address, from_address, min(i) AS first_index, max(i) AS last_index
      FROM e GROUP BY 1, 2, 3)
SELECT s.*, count(DISTINCT e.hash) AS enclosed
FROM s JOIN e ON e.block_hash = s.block_hash AND e.to_address = s.to_address
  AND e.from_address <> s.from_address AND e.i > first_index AND e.i < last_index
GROUP BY ALL
