-- Stays of job components in each status by the status that followed, until 2024-07-03 12:00.
WITH typed AS (
  SELECT *, nullif(upper(trim(status_description)), '') AS status,
         upper(trim(last_value(component_type_code) OVER (PARTITION BY job_component_id ORDER BY transaction_seq, component_txn_key
                                                          ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))) AS component_type
  FROM job_components
),
stays AS (
  SELECT * FROM (SELECT *, lag(status) OVER (PARTITION BY job_component_id ORDER BY transaction_seq, component_txn_key) AS before
                 FROM typed WHERE status IS NOT NULL)
  WHERE before IS NULL OR before <> status
),
lengths AS (
  SELECT component_type, status, lead(status) OVER w AS next_status,
         greatest(date_diff('microsecond', transaction_date, coalesce(lead(transaction_date) OVER w, TIMESTAMP '2024-07-03 12:00:00')), 0) / 3600000000.0 AS hours
  FROM stays WINDOW w AS (PARTITION BY job_component_id ORDER BY transaction_seq, component_txn_key)
)
SELECT component_type, status, next_status, count(*) AS stays, avg(hours) AS avg_hours, median(hours) AS median_hours
FROM lengths GROUP BY ALL
