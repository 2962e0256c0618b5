-- Out-of-hours notification flag of each current claim.
WITH cc AS (
  SELECT *, hour(notification_date) * 60 + minute(notification_date) AS m,
         upper(trim(claim_number)) AS cn
  FROM (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY transaction_seq DESC, claim_key DESC) AS rn
        FROM claim_versions WHERE upper(trim(current_flag)) = 'Y') WHERE rn = 1
)
SELECT claim_id,
  CASE WHEN starts_with(cn, 'IC') AND (m BETWEEN 1260 AND 1439 OR m BETWEEN 60 AND 479) THEN 'YES'
       WHEN starts_with(cn, 'MC') AND (m BETWEEN 1365 AND 1379 OR m BETWEEN 60 AND 435) THEN 'YES'
       ELSE 'NO' END AS out_of_hours
FROM cc
