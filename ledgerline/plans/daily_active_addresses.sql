-- Per UTC day: distinct addresses sending or receiving in 2026 deliveries.
WITH r AS (SELECT trim(from_address, ' ') AS f, trim(to_address, ' ') AS t,
                  DATE '1970-01-01' + CAST(floor(block_timestamp / 86400) AS INT) AS d
           FROM chain_txs WHERE date BETWEEN '2026-01-01' AND '2026-12-31'),
a AS (SELECT d, f AS addr, TRUE AS s FROM r WHERE f IS NOT NULL
      UNION ALL SELECT d, t, FALSE FROM r WHERE t IS NOT NULL)
SELECT d AS block_date, count(DISTINCT addr) AS active_addresses,
       count(DISTINCT addr) FILTER (WHERE s) AS senders,
       count(DISTINCT addr) FILTER (WHERE NOT s) AS receivers
FROM a GROUP BY d
