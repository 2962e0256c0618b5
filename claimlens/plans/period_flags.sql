-- Reporting-period flags against 2024-07-03 12:00:00 (a Wednesday, so week to date is 2..3 days back).
WITH cc AS (
  SELECT *, date_diff('day', CAST(notification_date AS DATE), DATE '2024-07-03') AS g
  FROM (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY transaction_seq DESC, claim_key DESC) AS rn
        FROM claim_versions WHERE upper(trim(current_flag)) = 'Y') WHERE rn = 1
)
SELECT claim_id,
  CAST(CASE WHEN g = 1 THEN 1 ELSE 0 END AS INTEGER) AS yesterday,
  CAST(CASE WHEN g BETWEEN 2 AND 3 THEN 1 ELSE 0 END AS INTEGER) AS week_to_date,
  CAST(CASE WHEN year(notification_date) = 2024 AND month(notification_date) = 7 THEN 1 ELSE 0 END AS INTEGER) AS month_to_date,
  CAST(CASE WHEN year(notification_date) = 2024 THEN 1 ELSE 0 END AS INTEGER) AS year_to_date
FROM cc
