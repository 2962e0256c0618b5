-- Deployer, date added and refuser of each current component.
WITH comp AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY job_component_id ORDER BY transaction_seq DESC, component_txn_key DESC) AS rn FROM job_components WHERE upper(trim(current_flag)) = 'Y') WHERE rn = 1),
users AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_party_id ORDER BY CASE WHEN upper(trim(current_flag)) = 'Y' THEN 1 ELSE 0 END DESC, eff_start DESC, user_key DESC) AS rn FROM staff) WHERE rn = 1),
dep AS (
  SELECT * FROM (SELECT job_component_id, performed_by AS deployer_id,
                        row_number() OVER (PARTITION BY job_component_id ORDER BY transaction_seq, component_txn_key) AS rk
                 FROM job_components) WHERE rk = 1
), added AS (
  SELECT * FROM (SELECT job_component_id, transaction_date AS date_added,
                        row_number() OVER (PARTITION BY job_component_id ORDER BY component_txn_key) AS rk
                 FROM job_components) WHERE rk = 1
)
SELECT c.job_component_id, dep.deployer_id, ud.full_username AS deployer, added.date_added,
       CASE WHEN c.refused_date IS NOT NULL THEN c.performed_by END AS refuser_id,
       ur.full_username AS refuser
FROM comp c
LEFT JOIN dep ON c.job_component_id = dep.job_component_id
LEFT JOIN added ON c.job_component_id = added.job_component_id
LEFT JOIN users ud ON dep.deployer_id = ud.user_party_id
LEFT JOIN users ur ON (CASE WHEN c.refused_date IS NOT NULL THEN c.performed_by END) = ur.user_party_id
