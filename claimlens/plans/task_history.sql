-- First creation, latest deferral and alphabetically greatest deferrer per task.
WITH users AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_party_id ORDER BY CASE WHEN upper(trim(current_flag)) = 'Y' THEN 1 ELSE 0 END DESC, eff_start DESC, user_key DESC) AS rn FROM staff) WHERE rn = 1)
SELECT t.task_id,
  min(t.transaction_date) FILTER (WHERE upper(trim(t.transaction_type)) = 'CREATED') AS first_created,
  max(t.transaction_date) FILTER (WHERE upper(trim(t.transaction_type)) = 'DEFERRED') AS last_deferred,
  max(u.full_username) FILTER (WHERE upper(trim(t.transaction_type)) = 'DEFERRED') AS deferred_by
FROM tasks t LEFT JOIN users u ON t.performed_by = u.user_party_id
GROUP BY t.task_id
