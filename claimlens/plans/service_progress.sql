-- Repair completion and latest tow progress per current claim.
WITH comp AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY job_component_id ORDER BY transaction_seq DESC, component_txn_key DESC) AS rn
                 FROM job_components WHERE upper(trim(current_flag)) = 'Y') WHERE rn = 1
), cc AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY transaction_seq DESC, claim_key DESC) AS rn
                 FROM claim_versions WHERE upper(trim(current_flag)) = 'Y') WHERE rn = 1
), done AS (
  SELECT DISTINCT claim_id FROM comp
  WHERE upper(trim(job_party_type)) = 'FIRST PARTY' AND upper(trim(job_type)) = 'MOTOR'
    AND upper(trim(component_type_code)) = 'MOTOR_REPAIR' AND upper(trim(status_description)) = 'COMPLETE'
), tow AS (
  SELECT * FROM (
    SELECT comp.claim_id, upper(trim(comp.status_description)) AS s,
           row_number() OVER (PARTITION BY comp.claim_id ORDER BY comp.transaction_date DESC NULLS LAST, comp.job_component_id DESC) AS rn
    FROM comp JOIN providers p ON comp.serviceprovider_key = p.serviceprovider_key
    WHERE upper(trim(p.service_type)) = 'RECOVERY AGENTS' AND upper(trim(comp.status_description)) IN ('ACCEPTED', 'COMPLETE')
      AND comp.claim_id IS NOT NULL) WHERE rn = 1
)
SELECT cc.claim_id, CAST(CASE WHEN done.claim_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS repair_complete,
  CASE WHEN tow.s = 'COMPLETE' THEN 'Completed'
       WHEN tow.s = 'ACCEPTED' AND upper(trim(cc.status_code)) IN ('OPEN', 'REOPENED') THEN 'Deployed' END AS tow_progress
FROM cc LEFT JOIN done ON cc.claim_id = done.claim_id LEFT JOIN tow ON cc.claim_id = tow.claim_id
