-- Per UTC day of 2026 deliveries, the 10 senders with the most distinct entries.
WITH e AS (SELECT DISTINCT trim(hash, ' ') AS h, trim(block_hash, ' ') AS bh,
                  trim(from_address, ' ') AS from_address, block_timestamp
           FROM chain_txs WHERE date BETWEEN '2026-01-01' AND '2026-12-31'),
c AS (SELECT DATE '1970-01-01' + CAST(floor(block_timestamp / 86400) AS INT) AS block_date, from_address, count(*) AS transactions
      FROM e GROUP BY 1, 2)
SELECT block_date, CAST(row_number() OVER (PARTITION BY block_date ORDER BY transactions DESC, from_address) AS INT) AS rank,
       from_address, transactions
FROM c QUALIFY rank <= 10
