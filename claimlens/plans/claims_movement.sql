-- Open claims per month and claim-number prefix, from each claim's version valid at every month's end until 2024-07-03.
WITH months AS (
  SELECT CAST(m AS DATE) AS month, m - INTERVAL 1 MICROSECOND AS t0, m + INTERVAL 1 MONTH - INTERVAL 1 MICROSECOND AS t1
  FROM (SELECT unnest(generate_series(date_trunc('month', (SELECT min(eff_start) FROM claim_versions)), TIMESTAMP '2024-06-01', INTERVAL 1 MONTH)) AS m)
),
prefixes AS (SELECT claim_id, upper(trim(substring(max_by(claim_number, claim_key), 1, 2))) AS prefix FROM claim_versions GROUP BY claim_id),
state AS (
  SELECT t, claim_id, max_by(coalesce(upper(trim(status_code)) IN ('OPEN', 'REOPENED'), false), (transaction_seq, claim_key)) AS is_open
  FROM (SELECT t0 AS t FROM months UNION SELECT t1 FROM months) JOIN claim_versions ON eff_start <= t AND t <= eff_end
  GROUP BY t, claim_id
),
moved AS (
  SELECT month, prefix, s.is_open AS was, e.is_open AS now
  FROM months CROSS JOIN prefixes p
  LEFT JOIN state s ON s.t = t0 AND s.claim_id = p.claim_id LEFT JOIN state e ON e.t = t1 AND e.claim_id = p.claim_id
)
SELECT month, prefix, count(*) FILTER (was) AS open_start, count(*) FILTER (now AND was IS NULL) AS new,
       count(*) FILTER (now AND NOT was) AS reopened, count(*) FILTER (was AND NOT coalesce(now, false)) AS closed,
       count(*) FILTER (now) AS open_end
FROM moved GROUP BY month, prefix
