-- 1 when a current claim has an unfinished intake-incomplete task.
WITH cc AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY transaction_seq DESC, claim_key DESC) AS rn
                 FROM claim_versions WHERE upper(trim(current_flag)) = 'Y') WHERE rn = 1
), ct AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY task_id ORDER BY transaction_date DESC, task_txn_key DESC) AS rn
                 FROM tasks WHERE upper(trim(current_flag)) = 'Y') WHERE rn = 1
), hit AS (
  SELECT DISTINCT claim_id FROM ct
  WHERE upper(trim(task_name)) IN ('INTAKE INCOMPLETE - CALL BACK', 'INTAKE INCOMPLETE - DOCS') AND completed_date_key = 0
)
SELECT cc.claim_id, CAST(CASE WHEN hit.claim_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS intake_incomplete
FROM cc LEFT JOIN hit ON cc.claim_id = hit.claim_id
