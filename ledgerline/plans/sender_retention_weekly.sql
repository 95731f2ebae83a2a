-- Senders of each first week that were active again some weeks later.
WITH a AS (SELECT DISTINCT trim(from_address, ' ') AS sender,
                  CAST(date_trunc('week', DATE '1970-01-01' + CAST(floor(block_timestamp / 86400) AS INT)) AS DATE) AS week
           FROM chain_txs),
c AS (SELECT sender, min(week) AS cohort_week FROM a GROUP BY 1),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INT) AS weeks_after, count(*) AS senders,
       any_value(cohort_size) AS cohort_size, count(*) / any_value(cohort_size) AS retention
FROM a JOIN c USING (sender) JOIN s USING (cohort_week) GROUP BY 1, 2
