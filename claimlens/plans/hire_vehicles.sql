-- Hire vehicle of each current hire component.
WITH comp AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY job_component_id ORDER BY transaction_seq DESC, component_txn_key DESC) AS rn FROM job_components WHERE upper(trim(current_flag)) = 'Y') WHERE rn = 1)
SELECT job_component_id, claim_id, upper(replace(hire_vehicle_reg, ' ', '')) AS registration, hire_category
FROM comp
WHERE upper(trim(component_type_code)) = 'HIRE' AND hire_vehicle_reg IS NOT NULL AND trim(hire_vehicle_reg) <> ''
