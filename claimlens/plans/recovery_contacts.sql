-- Newest recovery handler and the other side's insurer party per current claim.
WITH cc AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY transaction_seq DESC, claim_key DESC) AS rn
                 FROM claim_versions WHERE upper(trim(current_flag)) = 'Y') WHERE rn = 1
), users AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_party_id
                        ORDER BY CASE WHEN upper(trim(current_flag)) = 'Y' THEN 1 ELSE 0 END DESC, eff_start DESC, user_key DESC) AS rn
                 FROM staff) WHERE rn = 1
), h AS (
  SELECT * FROM (SELECT claim_id, party_id,
                        row_number() OVER (PARTITION BY claim_id ORDER BY eff_start DESC NULLS LAST, eff_end DESC NULLS LAST, link_key DESC) AS rn
                 FROM claim_parties WHERE upper(trim(current_flag)) = 'Y' AND upper(trim(nature)) = 'CLAIM_HANDLER'
                   AND upper(trim(handler_type)) = 'RECOVERY HANDLER') WHERE rn = 1
), ins AS (
  SELECT * FROM (SELECT upper(trim(organisation_name)) AS name, party_id,
                        row_number() OVER (PARTITION BY upper(trim(organisation_name)) ORDER BY audit_key DESC, link_key DESC) AS rn
                 FROM claim_parties WHERE upper(trim(partytype_code)) = 'INSURER') WHERE rn = 1
)
SELECT cc.claim_id, coalesce(u.full_username, 'NA') AS recovery_handler, ins.party_id AS tp_insurer_party_id
FROM cc LEFT JOIN h ON cc.claim_id = h.claim_id
        LEFT JOIN users u ON h.party_id = u.user_party_id
        LEFT JOIN ins ON upper(trim(cc.tp_insurer)) = ins.name
