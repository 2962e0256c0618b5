-- Earliest live, non-zero recovery negotiation with a known handler per current claim.
WITH cc AS (SELECT DISTINCT claim_id FROM claim_versions WHERE upper(trim(current_flag)) = 'Y'),
users AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_party_id
                        ORDER BY CASE WHEN upper(trim(current_flag)) = 'Y' THEN 1 ELSE 0 END DESC, eff_start DESC, user_key DESC) AS rn
                 FROM staff) WHERE rn = 1
), cand AS (
  SELECT n.*, u.full_username AS handler,
         row_number() OVER (PARTITION BY n.claim_id ORDER BY n.transaction_date ASC NULLS FIRST, n.negotiation_txn_key ASC) AS rk
  FROM negotiations n JOIN users u ON n.handler_id = u.user_party_id
  WHERE upper(trim(n.current_flag)) = 'Y' AND upper(trim(n.negotiation_type_code)) = 'RECOVERY'
    AND n.status IS NOT NULL AND upper(trim(n.status)) <> 'REJECTED'
    AND n.demand_amt IS NOT NULL AND n.demand_amt <> 0 AND n.claim_id IN (SELECT claim_id FROM cc)
)
SELECT claim_id, negotiation_id, demand_amt AS demanded, transaction_date AS requested_date, handler, 'Negotiation' AS channel
FROM cand WHERE rk = 1
