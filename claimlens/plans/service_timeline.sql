-- Milestone dates, service label and repair or hire duration per current component.
WITH comp AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY job_component_id ORDER BY transaction_seq DESC, component_txn_key DESC) AS rn FROM job_components WHERE upper(trim(current_flag)) = 'Y') WHERE rn = 1)
SELECT c.job_component_id, c.claim_id,
  CASE WHEN upper(trim(c.component_type_code)) = 'MOTOR_REPAIR'
        AND upper(trim(p.company_name)) IN ('KEYSTONE CREDIT REPAIRS', 'LOWFIELD ACCIDENT REPAIR CREDIT') THEN 'CREDIT REPAIR'
       ELSE upper(trim(c.component_type_description)) END AS service_label,
  CAST(c.deployed_date AS DATE) AS deployed, CAST(c.accepted_date AS DATE) AS accepted,
  CAST(c.work_started_date AS DATE) AS work_started, CAST(c.completed_date AS DATE) AS completed,
  CAST(c.refused_date AS DATE) AS refused,
  CAST(CASE WHEN upper(trim(c.component_type_code)) = 'MOTOR_REPAIR'
            THEN date_diff('day', CAST(c.work_started_date AS DATE), CAST(c.completed_date AS DATE)) END AS INTEGER) AS repair_days,
  CAST(CASE WHEN upper(trim(c.component_type_code)) = 'HIRE'
            THEN date_diff('day', CAST(c.work_started_date AS DATE), CAST(c.completed_date AS DATE)) END AS INTEGER) AS hire_days
FROM comp c LEFT JOIN providers p ON c.serviceprovider_key = p.serviceprovider_key
