-- Insurer with the earliest link over the whole link history of each current claim.
WITH cc AS (
  SELECT DISTINCT claim_id FROM claim_versions WHERE upper(trim(current_flag)) = 'Y'
), first_ins AS (
  SELECT * FROM (SELECT claim_id, organisation_name,
                        row_number() OVER (PARTITION BY claim_id ORDER BY eff_start ASC NULLS LAST, link_key ASC) AS rn
                 FROM claim_parties WHERE upper(trim(nature)) = 'INSURER') WHERE rn = 1
)
SELECT cc.claim_id, first_ins.organisation_name AS original_insurer
FROM cc LEFT JOIN first_ins ON cc.claim_id = first_ins.claim_id
