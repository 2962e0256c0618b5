-- Versions, reopenings and days open (to closing, or to 2024-07-03 while not closed) per current claim.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY transaction_seq DESC, claim_key DESC) AS rn
                 FROM claim_versions WHERE upper(trim(current_flag)) = 'Y') WHERE rn = 1
), hist AS (
  SELECT claim_id, count(*) AS versions, count(*) FILTER (WHERE upper(trim(status_code)) = 'REOPENED') AS reopened
  FROM claim_versions GROUP BY claim_id
)
SELECT cur.claim_id, cur.claim_number, upper(trim(cur.status_code)) AS status_code, cur.notification_date, cur.closed_date,
  hist.versions, hist.reopened,
  CAST(date_diff('day', CAST(cur.notification_date AS DATE),
       CAST(CASE WHEN upper(trim(cur.status_code)) = 'CLOSED' THEN cur.closed_date ELSE TIMESTAMP '2024-07-03 12:00:00' END AS DATE)) AS INTEGER) AS days_open
FROM cur JOIN hist ON cur.claim_id = hist.claim_id
