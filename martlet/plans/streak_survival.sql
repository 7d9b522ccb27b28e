-- Streaks at risk, ended and still running per length, and the estimated chance that a streak lasts longer.
WITH RECURSIVE m AS (
  SELECT DISTINCT customer_id, year(CAST(t_dat AS DATE)) * 12 + month(CAST(t_dat AS DATE)) AS i FROM purchases WHERE t_dat >= '2018-09-01'
),
runs AS (
  SELECT max(i) AS last_i, COUNT(*) AS k
  FROM (SELECT customer_id, i, i - row_number() OVER (PARTITION BY customer_id ORDER BY i) AS run FROM m) GROUP BY customer_id, run
),
ends AS (SELECT k, last_i = (SELECT max(i) FROM m) AS running FROM runs),
per AS (
  SELECT r.k, (SELECT COUNT(*) FROM ends WHERE k >= r.k) AS at_risk, (SELECT COUNT(*) FROM ends WHERE k = r.k AND NOT running) AS ended,
         (SELECT COUNT(*) FROM ends WHERE k = r.k AND running) AS running
  FROM (SELECT unnest(range(1, (SELECT max(k) + 1 FROM ends))) AS k) r
),
chain AS (
  SELECT k, 1 - ended / at_risk AS s FROM per WHERE k = 1
  UNION ALL
  SELECT per.k, s * (1 - ended / at_risk) FROM chain JOIN per ON per.k = chain.k + 1
)
SELECT CAST(k AS INTEGER), CAST(at_risk AS BIGINT), CAST(ended AS BIGINT), CAST(running AS BIGINT), CAST(s AS DOUBLE) FROM per JOIN chain USING (k)
