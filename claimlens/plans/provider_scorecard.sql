-- Placements, outcomes, acceptance rate and average days to acceptance per provider and service type.
WITH comp AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY job_component_id ORDER BY transaction_seq DESC, component_txn_key DESC) AS rn
                 FROM job_components WHERE upper(trim(current_flag)) = 'Y') WHERE rn = 1
), x AS (
  SELECT trim(p.company_name) AS provider_name, upper(trim(p.service_type)) AS service_type,
         upper(trim(c.status_description)) AS s,
         date_diff('day', CAST(c.deployed_date AS DATE), CAST(c.accepted_date AS DATE)) AS d
  FROM comp c LEFT JOIN providers p ON c.serviceprovider_key = p.serviceprovider_key
)
SELECT provider_name, service_type, count(*) AS components,
  count(*) FILTER (WHERE s IN ('ACCEPTED', 'ESTIMATED', 'ESTIMATE AUTHORISED', 'IN PROGRESS', 'INVOICE ENTERED', 'INVOICED', 'COMPLETE', 'SETTLED')) AS accepted,
  count(*) FILTER (WHERE s IN ('REFUSED', 'REPUDIATED')) AS refused,
  count(*) FILTER (WHERE s = 'CANCELLED') AS cancelled,
  count(*) FILTER (WHERE s IN ('COMPLETE', 'SETTLED')) AS completed,
  round(CAST(count(*) FILTER (WHERE s IN ('ACCEPTED', 'ESTIMATED', 'ESTIMATE AUTHORISED', 'IN PROGRESS', 'INVOICE ENTERED', 'INVOICED', 'COMPLETE', 'SETTLED')) AS DOUBLE) / count(*), 4) AS acceptance_rate,
  round(avg(d), 2) AS avg_days_to_accept
FROM x GROUP BY ALL
