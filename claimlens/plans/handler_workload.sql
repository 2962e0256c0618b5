-- Open and overdue tasks per user and workgroup at 2024-07-03 12:00.
WITH ct AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY task_id ORDER BY transaction_date DESC, task_txn_key DESC) AS rn FROM tasks WHERE upper(trim(current_flag)) = 'Y') WHERE rn = 1)
SELECT user_party_id, workgroup, count(*) AS open_tasks,
       count(*) FILTER (WHERE due_date < TIMESTAMP '2024-07-03 12:00:00') AS overdue
FROM ct WHERE upper(trim(transaction_type)) NOT IN ('COMPLETED', 'CANCELLED')
GROUP BY ALL
