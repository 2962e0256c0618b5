-- At-fault scheme repairs on member claims.
WITH comp AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY job_component_id ORDER BY transaction_seq DESC, component_txn_key DESC) AS rn
                 FROM job_components WHERE upper(trim(current_flag)) = 'Y') WHERE rn = 1
), cc AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY transaction_seq DESC, claim_key DESC) AS rn
                 FROM claim_versions WHERE upper(trim(current_flag)) = 'Y') WHERE rn = 1
), sc AS (
  SELECT comp.job_component_id, comp.claim_id, comp.job_id,
         upper(trim(comp.job_type)) AS job_type, upper(trim(comp.job_party_type)) AS job_party_type,
         upper(trim(comp.component_type_code)) AS component_type_code,
         upper(trim(comp.component_type_description)) AS component_type_description,
         upper(trim(comp.status_description)) AS status, upper(trim(comp.tracking_only)) AS tracking_only,
         upper(trim(comp.contact_role)) AS contact_role, trim(p.company_name) AS provider_name,
         upper(trim(p.service_type)) AS service_type, upper(trim(p.network_approved)) AS network_approved,
         upper(trim(cc.liability_decision)) AS liability, upper(trim(cc.claim_number)) AS cn
  FROM comp JOIN providers p ON comp.serviceprovider_key = p.serviceprovider_key
  LEFT JOIN cc ON comp.claim_id = cc.claim_id
  WHERE comp.claim_id IS NOT NULL AND upper(trim(p.company_name)) <> 'CARRICK CAR RENTAL'
), f AS (
  SELECT *,
    coalesce(job_party_type = 'FIRST PARTY' AND job_type = 'MOTOR', false) AS fpm,
    coalesce(liability IS NOT NULL AND liability <> 'FAULT', false) AS naf,
    coalesce(status IS NOT NULL AND status NOT IN ('REFUSED', 'CANCELLED', 'REPUDIATED'), false) AS agreed,
    coalesce(status IN ('REFUSED', 'CANCELLED', 'REPUDIATED'), false) AS declined,
    coalesce(upper(provider_name) IN ('KEYSTONE CREDIT REPAIRS', 'LOWFIELD ACCIDENT REPAIR CREDIT'), false) AS credit
  FROM sc
)
, fam AS (SELECT * FROM f WHERE fpm AND starts_with(cn, 'MC') AND liability = 'FAULT' AND component_type_description = 'AT FAULT SCHEME')
SELECT claim_id, count(*) AS total, count(*) FILTER (WHERE agreed) AS agreed, count(*) FILTER (WHERE declined) AS declined,
  count(*) FILTER (WHERE status IN ('ASSIGNED','ACCEPTED','DEPLOYED')) AS pending,
  count(*) FILTER (WHERE status IN ('ESTIMATED','ESTIMATE AUTHORISED','IN PROGRESS')) AS accepted,
  count(*) FILTER (WHERE status IN ('INVOICE ENTERED','INVOICED','COMPLETE','SETTLED')) AS complete
FROM fam GROUP BY claim_id
