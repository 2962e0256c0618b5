-- Claim-handler spells from the whole link history.
WITH cc AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY transaction_seq DESC, claim_key DESC) AS rn FROM claim_versions WHERE upper(trim(current_flag)) = 'Y') WHERE rn = 1),
users AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_party_id ORDER BY CASE WHEN upper(trim(current_flag)) = 'Y' THEN 1 ELSE 0 END DESC, eff_start DESC, user_key DESC) AS rn FROM staff) WHERE rn = 1),
ends AS (SELECT claim_id, party_id, eff_start, min(eff_end) AS e FROM claim_parties WHERE claim_id IS NOT NULL GROUP BY ALL),
sp AS (SELECT DISTINCT claim_id, party_id, eff_start, handler_type FROM claim_parties
       WHERE upper(trim(nature)) = 'CLAIM_HANDLER' AND claim_id IS NOT NULL)
SELECT sp.claim_id, cc.claim_number, sp.party_id AS handler_id, u.full_username AS handler, sp.handler_type AS team,
  sp.eff_start AS assigned,
  CASE WHEN ends.e = TIMESTAMP '9999-12-31 23:59:59' THEN NULL ELSE ends.e END AS removed,
  CASE WHEN ends.e = TIMESTAMP '9999-12-31 23:59:59' THEN 'Current' ELSE 'Replaced' END AS handler_status
FROM sp
LEFT JOIN ends ON sp.claim_id = ends.claim_id AND sp.party_id = ends.party_id AND sp.eff_start = ends.eff_start
LEFT JOIN cc ON sp.claim_id = cc.claim_id
LEFT JOIN users u ON sp.party_id = u.user_party_id
