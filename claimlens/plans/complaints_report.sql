-- Current complaints with timeliness flags, days open (as of 2024-07-03 12:00) and counters.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY complaint_id ORDER BY complaint_key DESC) AS rk
                 FROM complaints WHERE upper(trim(current_flag)) = 'Y') WHERE rk = 1
), cc AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY transaction_seq DESC, claim_key DESC) AS rn FROM claim_versions WHERE upper(trim(current_flag)) = 'Y') WHERE rn = 1),
x AS (
  SELECT cur.*, cc.claim_number,
    date_diff('day', CAST(created_date AS DATE), CAST(resolution_date AS DATE)) AS dc,
    date_diff('day', CAST(received_date AS DATE), CAST(resolution_date AS DATE))
      - 2 * (floor(date_diff('day', DATE '1970-01-04', CAST(resolution_date AS DATE)) / 7)
             - floor(date_diff('day', DATE '1970-01-04', CAST(received_date AS DATE)) / 7))
      - CASE WHEN dayofweek(received_date) = 0 THEN 1 ELSE 0 END
      + CASE WHEN dayofweek(resolution_date) = 0 THEN 1 ELSE 0 END AS wd,
    upper(trim(status)) AS st, upper(trim(complaint_reason)) AS rs
  FROM cur LEFT JOIN cc ON cur.claim_id = cc.claim_id
)
SELECT complaint_id, claim_id, claim_number, status, created_date, received_date, resolution_date,
  CASE WHEN dc <= 1 THEN 'Y' ELSE 'N' END AS resolved_1_day,
  CASE WHEN dc <= 4 THEN 'Y' ELSE 'N' END AS resolved_4_days,
  CASE WHEN wd <= 3 THEN 'Y' ELSE 'N' END AS within_3_working_days,
  CAST(date_diff('day', CAST(received_date AS DATE), CAST(coalesce(resolution_date, TIMESTAMP '2024-07-03 12:00:00') AS DATE)) + 1 AS INTEGER) AS days_open,
  CAST(row_number() OVER (PARTITION BY claim_id ORDER BY complaint_id) AS INTEGER) AS complaint_seq,
  CAST(CASE WHEN st IN ('RESOLVED', 'CONCLUDED') AND rs <> 'EOD' THEN 1 ELSE 0 END AS INTEGER) AS resolved_count,
  CAST(CASE WHEN wd <= 3 AND coalesce(st <> 'ERRONEOUS', true) AND rs NOT IN ('EOD', 'FEEDBACK') THEN 1 ELSE 0 END AS INTEGER) AS informal_count
FROM x
