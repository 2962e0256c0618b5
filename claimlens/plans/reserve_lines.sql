-- Current reserve lines on current claims with the job's sub-claim type.
WITH cc AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY transaction_seq DESC, claim_key DESC) AS rn FROM claim_versions WHERE upper(trim(current_flag)) = 'Y') WHERE rn = 1),
j AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY component_txn_key DESC) AS rk
                 FROM job_components WHERE upper(trim(current_flag)) = 'Y') WHERE rk = 1
)
SELECT r.reserve_line_key, r.claim_id, cc.claim_number, r.job_id, r.hod_id, r.hod_description,
  CASE WHEN upper(trim(j.job_party_type)) = 'FIRST PARTY' AND upper(trim(j.job_type)) = 'MOTOR' THEN 'IVD'
       WHEN upper(trim(j.job_party_type)) = 'THIRD PARTY' AND upper(trim(j.job_type)) = 'MOTOR' THEN 'TPVD'
       WHEN upper(trim(j.job_type)) = 'PI' THEN 'PI'
       WHEN upper(trim(j.job_type)) = 'GENERIC' THEN 'TPPD' END AS sub_claim_type,
  r.reserve_amount, r.reserve_recovery_amount
FROM reserves r JOIN cc ON r.claim_id = cc.claim_id LEFT JOIN j ON r.job_id = j.job_id
WHERE upper(trim(r.current_flag)) = 'Y'
