-- Non-passenger third-party claimants of each current claim, numbered by party id, with their insurer.
WITH cc AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY transaction_seq DESC, claim_key DESC) AS rn FROM claim_versions WHERE upper(trim(current_flag)) = 'Y') WHERE rn = 1),
tp AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY claim_id, party_id ORDER BY link_key DESC) AS rk
                 FROM claim_parties WHERE upper(trim(current_flag)) = 'Y' AND upper(trim(nature)) = 'THIRD_PARTY'
                   AND coalesce(passenger_ind, false) <> true) WHERE rk = 1
), ins AS (
  SELECT * FROM (SELECT claim_id, parent_party_id, organisation_name,
                        row_number() OVER (PARTITION BY claim_id ORDER BY eff_start DESC NULLS LAST, link_key DESC) AS rk
                 FROM claim_parties WHERE upper(trim(current_flag)) = 'Y' AND upper(trim(nature)) = 'THIRD_PARTY_INSURER') WHERE rk = 1
)
SELECT CAST(row_number() OVER (PARTITION BY tp.claim_id ORDER BY tp.party_id) AS INTEGER) AS tp_number,
  tp.claim_id, cc.claim_number, tp.party_id, tp.forename, tp.surname, tp.registration, tp.vehicle_make, tp.vehicle_model,
  tp.liability_percentage, tp.mobile, tp.email,
  CASE WHEN ins.parent_party_id = tp.party_id THEN ins.organisation_name ELSE cc.tp_insurer END AS insurer
FROM tp JOIN cc ON tp.claim_id = cc.claim_id LEFT JOIN ins ON tp.claim_id = ins.claim_id
