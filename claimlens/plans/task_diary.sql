-- Diary and activation date of each current task.
WITH ct AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY task_id ORDER BY transaction_date DESC, task_txn_key DESC) AS rn FROM tasks WHERE upper(trim(current_flag)) = 'Y') WHERE rn = 1)
SELECT task_id, upper(trim(transaction_type)) AS transaction_type,
  CASE WHEN upper(trim(transaction_type)) IN ('CREATED', 'UNASSIGNED') THEN due_date
       WHEN upper(trim(transaction_type)) = 'DEFERRED' THEN deferred_date END AS diary_date,
  CASE WHEN upper(trim(transaction_type)) IN ('CREATED', 'DEFERRED') THEN activate_time END AS activation_date
FROM ct
