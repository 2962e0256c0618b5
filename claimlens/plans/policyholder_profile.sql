-- Policyholder name, contacts and age at 2024-07-03, and days from incident to notification.
WITH cc AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY transaction_seq DESC, claim_key DESC) AS rn
                 FROM claim_versions WHERE upper(trim(current_flag)) = 'Y') WHERE rn = 1
), ph AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY link_key DESC) AS rn
                 FROM claim_parties WHERE upper(trim(current_flag)) = 'Y' AND upper(trim(nature)) = 'POLICYHOLDER') WHERE rn = 1
)
SELECT cc.claim_id,
  ph.title || ' ' || ph.forename || ' ' || ph.surname AS name,
  ph.email, ph.mobile, ph.postcode,
  CAST(2024 - year(ph.dob) - CASE WHEN month(ph.dob) > 7 OR (month(ph.dob) = 7 AND day(ph.dob) > 3) THEN 1 ELSE 0 END AS INTEGER) AS age,
  CAST(date_diff('day', CAST(cc.incident_date AS DATE), CAST(cc.notification_date AS DATE)) AS INTEGER) AS days_to_notify
FROM cc LEFT JOIN ph ON cc.claim_id = ph.claim_id
