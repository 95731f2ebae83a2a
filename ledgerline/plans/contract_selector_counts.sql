-- Per selector of 2026 contract rows: contracts exposing it and those labelled as tokens.
WITH p AS (SELECT trim(address, ' ') AS address, unnest(function_sighashes) AS selector, is_erc20
           FROM chain_contracts WHERE date BETWEEN '2026-01-01' AND '2026-12-31'),
c AS (SELECT selector, address, bool_or(coalesce(is_erc20, FALSE)) AS erc20 FROM p
      WHERE selector IS NOT NULL GROUP BY 1, 2)
SELECT selector, count(*) AS contracts, count(*) FILTER (WHERE erc20) AS erc20_contracts
FROM c GROUP BY selector
