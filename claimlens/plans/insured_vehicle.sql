-- Own vehicle of each current claim: highest vehicle id among current non-third-party links.
WITH cc AS (
  SELECT DISTINCT claim_id FROM claim_versions WHERE upper(trim(current_flag)) = 'Y'
), v AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY vehicle_id DESC, link_key DESC) AS rn
                 FROM claim_parties
                 WHERE upper(trim(current_flag)) = 'Y' AND vehicle_id IS NOT NULL AND upper(trim(nature)) <> 'THIRD_PARTY') WHERE rn = 1
)
SELECT v.claim_id, v.vehicle_id, v.registration, v.vehicle_make, v.vehicle_model, v.repairable, v.total_loss
FROM cc JOIN v ON cc.claim_id = v.claim_id
