-- Open tasks, and tasks closed since 2024-04-03 12:00 (three months before the reporting date).
WITH ct AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY task_id ORDER BY transaction_date DESC, task_txn_key DESC) AS rn FROM tasks WHERE upper(trim(current_flag)) = 'Y') WHERE rn = 1), cc AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY transaction_seq DESC, claim_key DESC) AS rn FROM claim_versions WHERE upper(trim(current_flag)) = 'Y') WHERE rn = 1)
SELECT ct.task_id, ct.claim_id, cc.claim_number, ct.task_name, ct.workgroup, ct.user_party_id,
       upper(trim(ct.transaction_type)) AS transaction_type, ct.due_date, ct.date_completed
FROM ct LEFT JOIN cc ON ct.claim_id = cc.claim_id
WHERE upper(trim(ct.transaction_type)) NOT IN ('COMPLETED', 'CANCELLED')
   OR ct.date_completed >= TIMESTAMP '2024-04-03 12:00:00'
