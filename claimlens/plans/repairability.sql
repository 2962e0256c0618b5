-- Repairable / total loss / unknown from the own vehicle's condition fields.
WITH cc AS (
  SELECT DISTINCT claim_id FROM claim_versions WHERE upper(trim(current_flag)) = 'Y'
), v AS (
  SELECT claim_id, upper(trim(repairable)) AS r, upper(trim(total_loss)) AS t
  FROM (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY vehicle_id DESC, link_key DESC) AS rn
        FROM claim_parties
        WHERE upper(trim(current_flag)) = 'Y' AND vehicle_id IS NOT NULL AND upper(trim(nature)) <> 'THIRD_PARTY') WHERE rn = 1
)
SELECT cc.claim_id,
  CASE WHEN v.claim_id IS NULL THEN 'UNKNOWN'
       WHEN (r IS NULL OR r = 'YES') AND (t IS NULL OR t = 'NO') THEN 'REPAIRABLE'
       WHEN (r = 'NO' AND t = 'YES') OR (r = 'NO' AND t IS NULL) OR (r IS NULL AND t = 'YES') THEN 'TOTAL LOSS'
       ELSE 'UNKNOWN' END AS repairability,
  CASE WHEN v.claim_id IS NOT NULL AND t IS NOT NULL THEN t ELSE 'NO' END AS total_loss_flag
FROM cc LEFT JOIN v ON cc.claim_id = v.claim_id
