-- Neighbours and triangles of each address among the links of 2026 transactions.
WITH t AS (SELECT DISTINCT trim(from_address, ' ') AS f, trim(to_address, ' ') AS r FROM chain_txs
           WHERE date BETWEEN '2026-01-01' AND '2026-12-31' AND to_address IS NOT NULL),
l AS (SELECT f AS a, r AS b FROM t WHERE f <> r UNION SELECT r, f FROM t WHERE f <> r),
n AS (SELECT a, count(*) AS neighbours FROM l GROUP BY a),
c AS (SELECT x.a, count(*) AS triangles FROM l x JOIN l y ON x.a = y.a AND x.b < y.b JOIN l z ON z.a = x.b AND z.b = y.b GROUP BY x.a)
SELECT n.a AS address, neighbours, coalesce(triangles, 0) AS triangles,
       CASE WHEN neighbours > 1 THEN coalesce(triangles, 0) / (neighbours * (neighbours - 1) / 2.0) END AS clustering
FROM n LEFT JOIN c ON n.a = c.a
