-- Current claims per notification day, channel and claim-number prefix.
WITH cc AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY transaction_seq DESC, claim_key DESC) AS rn FROM claim_versions WHERE upper(trim(current_flag)) = 'Y') WHERE rn = 1)
SELECT CAST(notification_date AS DATE) AS notified,
  CASE WHEN notification_method IS NULL OR trim(notification_method) = '' THEN 'VOICE'
       WHEN upper(trim(notification_method)) = 'WEB PORTAL' THEN 'ENOL'
       ELSE upper(trim(notification_method)) END AS method,
  upper(trim(substr(claim_number, 1, 2))) AS prefix, count(*) AS claims
FROM cc GROUP BY ALL
