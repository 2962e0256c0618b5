-- Notification channel and import flag of each current claim.
WITH cc AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY transaction_seq DESC, claim_key DESC) AS rn
                 FROM claim_versions WHERE upper(trim(current_flag)) = 'Y') WHERE rn = 1
)
SELECT claim_id,
       CASE WHEN notification_method IS NULL OR trim(notification_method) = '' THEN 'VOICE'
            WHEN upper(trim(notification_method)) = 'WEB PORTAL' THEN 'ENOL'
            ELSE upper(trim(notification_method)) END AS method,
       CASE WHEN upper(trim(notification_method)) = 'IMPORT' THEN 'YES' ELSE 'NO' END AS imported,
       CAST(CASE WHEN upper(trim(notification_method)) = 'IMPORT' THEN 1 ELSE 2 END AS INTEGER) AS import_sort
FROM cc
