-- For each exported block the latest feed block at or before it, of feed rows that convert wholly.
WITH f AS (SELECT DISTINCT CAST(trim(timestamp, ' ') AS BIGINT) AS moment, CAST(trim(number, ' ') AS BIGINT) AS number,
                  trim(hash, ' ') AS hash
           FROM (SELECT * FROM block_feed
                 WHERE regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND TRY_CAST(date AS DATE) IS NOT NULL
                   AND TRY_CAST(CASE WHEN regexp_matches(number, '^ *[+-]?[0-9]+ *$') THEN trim(number, ' ') END AS BIGINT) IS NOT NULL
                   AND TRY_CAST(CASE WHEN regexp_matches(timestamp, '^ *[+-]?[0-9]+ *$') THEN trim(timestamp, ' ') END AS BIGINT) IS NOT NULL
                   AND (size IS NULL OR TRY_CAST(CASE WHEN regexp_matches(size, '^ *[+-]?[0-9]+ *$') THEN trim(size, ' ') END AS BIGINT) IS NOT NULL)
                   AND (gas_limit IS NULL OR TRY_CAST(CASE WHEN regexp_matches(gas_limit, '^ *[+-]?[0-9]+ *$') THEN trim(gas_limit, ' ') END AS BIGINT) IS NOT NULL)
                   AND (gas_used IS NULL OR TRY_CAST(CASE WHEN regexp_matches(gas_used, '^ *[+-]?[0-9]+ *$') THEN trim(gas_used, ' ') END AS BIGINT) IS NOT NULL)
                   AND (base_fee_per_gas IS NULL OR TRY_CAST(CASE WHEN regexp_matches(base_fee_per_gas, '^ *[+-]?[0-9]+ *$') THEN trim(base_fee_per_gas, ' ') END AS BIGINT) IS NOT NULL)
                   AND (transaction_count IS NULL OR TRY_CAST(CASE WHEN regexp_matches(transaction_count, '^ *[+-]?[0-9]+ *$') THEN trim(transaction_count, ' ') END AS BIGINT) IS NOT NULL)
                   AND (difficulty IS NULL OR regexp_matches(difficulty, '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$'))
                   AND (total_difficulty IS NULL OR regexp_matches(total_difficulty, '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$'))) r),
b AS (SELECT DISTINCT number, trim(hash, ' ') AS hash, timestamp AS moment FROM chain_blocks),
j AS (SELECT b.number, b.hash, b.moment, f.number AS feed_number, f.hash AS feed_hash, f.moment AS feed_moment,
             row_number() OVER (PARTITION BY b.number, b.hash, b.moment ORDER BY f.moment DESC NULLS LAST, f.number DESC, f.hash DESC) AS place
      FROM b LEFT JOIN f ON f.moment <= b.moment)
SELECT number, hash, make_timestamp(moment * 1000000) AS block_time, feed_number, feed_hash,
       make_timestamp(feed_moment * 1000000) AS feed_time, moment - feed_moment AS seconds_behind
FROM j WHERE place = 1
