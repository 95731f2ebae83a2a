-- Lower median gas price per UTC day over distinct raw 2026 entries.
WITH e AS (SELECT DISTINCT trim(hash, ' ') AS h, trim(block_hash, ' ') AS bh, gas_price, block_timestamp
           FROM chain_txs WHERE date BETWEEN '2026-01-01' AND '2026-12-31' AND gas_price IS NOT NULL)
SELECT DATE '1970-01-01' + CAST(floor(block_timestamp / 86400) AS INT) AS block_date, count(*) AS transactions,
       list_sort(list(gas_price))[CAST(ceil(count(*) / 2) AS INTEGER)] AS median_gas_price
FROM e GROUP BY 1
