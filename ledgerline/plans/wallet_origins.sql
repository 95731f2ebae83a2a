-- The last transfer to each sender before it first sent anything, followed back to its beginning.
WITH RECURSIVE t AS (SELECT trim(hash, ' ') AS hash, trim(from_address, ' ') AS f, trim(to_address, ' ') AS r,
                            block_number AS n, transaction_index AS i, value, receipt_status FROM chain_txs),
s AS (SELECT f, n, i FROM t QUALIFY row_number() OVER (PARTITION BY f ORDER BY n, i) = 1),
u AS (SELECT s.f AS address, t.f AS funder FROM s JOIN t ON t.r = s.f AND (t.n < s.n OR t.n = s.n AND t.i < s.i)
      WHERE t.value > 0 AND NOT isnan(t.value) AND coalesce(receipt_status, 1) <> 0
      QUALIFY row_number() OVER (PARTITION BY s.f ORDER BY t.n DESC, t.i DESC, t.hash DESC, t.f DESC) = 1),
w AS (SELECT f AS address, f AS origin, 0 AS hops FROM s
      UNION ALL SELECT w.address, u.funder, hops + 1 FROM w JOIN u ON w.origin = u.address)
SELECT w.address AS from_address, u.funder, w.origin, w.hops
FROM w LEFT JOIN u ON w.address = u.address QUALIFY row_number() OVER (PARTITION BY w.address ORDER BY hops DESC) = 1
