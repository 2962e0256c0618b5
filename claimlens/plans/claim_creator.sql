-- Creator and team of each current claim, preferring the intake handler on imported claims.
WITH cc AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY transaction_seq DESC, claim_key DESC) AS rn
                 FROM claim_versions WHERE upper(trim(current_flag)) = 'Y') WHERE rn = 1
), users AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_party_id
                        ORDER BY CASE WHEN upper(trim(current_flag)) = 'Y' THEN 1 ELSE 0 END DESC, eff_start DESC, user_key DESC) AS rn
                 FROM staff) WHERE rn = 1
), opener AS (
  SELECT * FROM (SELECT claim_id, performed_by AS opener_id,
                        row_number() OVER (PARTITION BY claim_id ORDER BY transaction_seq ASC, claim_key ASC) AS rn
                 FROM claim_versions WHERE performed_by IN (SELECT user_party_id FROM staff)) WHERE rn = 1
), ct AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY task_id ORDER BY transaction_date DESC, task_txn_key DESC) AS rn
                 FROM tasks WHERE upper(trim(current_flag)) = 'Y') WHERE rn = 1
), handler AS (
  SELECT * FROM (SELECT claim_id, performed_by AS handler_id,
                        row_number() OVER (PARTITION BY claim_id ORDER BY transaction_date DESC, task_txn_key DESC) AS rn
                 FROM ct WHERE upper(trim(transaction_type)) = 'COMPLETED' AND contains(upper(trim(task_name)), 'ENOL')
                   AND claim_id IS NOT NULL) WHERE rn = 1
), x AS (
  SELECT cc.claim_id, coalesce(upper(trim(cc.notification_method)) = 'IMPORT', false) AS imported,
         o.opener_id, uo.full_username AS opener_name, uo.team_description AS opener_team,
         uh.full_username AS handler_name, uh.team_description AS handler_team
  FROM cc LEFT JOIN opener o ON cc.claim_id = o.claim_id
          LEFT JOIN handler h ON cc.claim_id = h.claim_id
          LEFT JOIN users uo ON o.opener_id = uo.user_party_id
          LEFT JOIN users uh ON h.handler_id = uh.user_party_id
)
SELECT claim_id,
  CASE WHEN imported THEN coalesce(handler_name, 'OTHER')
       WHEN opener_id IS NOT NULL THEN coalesce(opener_name, 'OTHER') END AS creator,
  CASE WHEN imported AND upper(trim(handler_team)) IN ('INTAKE ALPHA', 'INTAKE BRAVO', 'INTAKE NIGHT') THEN handler_team
       WHEN opener_id IS NOT NULL THEN coalesce(opener_team, 'OTHER')
       ELSE handler_team END AS creator_team
FROM x
