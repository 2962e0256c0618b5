-- Components per claim, provider service type and present status.
WITH comp AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY job_component_id ORDER BY transaction_seq DESC, component_txn_key DESC) AS rn
                 FROM job_components WHERE upper(trim(current_flag)) = 'Y') WHERE rn = 1
)
SELECT comp.claim_id, upper(trim(p.service_type)) AS service_type, upper(trim(comp.status_description)) AS status,
       count(comp.job_component_id) AS components
FROM comp LEFT JOIN providers p ON comp.serviceprovider_key = p.serviceprovider_key
WHERE comp.claim_id IS NOT NULL
GROUP BY ALL
