-- Offered and accepted tow-product flags per current claim from tow and scheme counts.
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
, g AS (
  SELECT *,
    fpm AND coalesce(service_type = 'RECOVERY AGENTS', false)
        AND upper(provider_name) IN ('ROADLIFT RECOVERY GROUP', 'SWIFTLINE TOWING', 'MOORSIDE VEHICLE RECOVERY') AS std_tow,
    fpm AND coalesce(service_type = 'RECOVERY AGENTS', false) AND upper(provider_name) = 'PREPAID TOW NETWORK' AS pre_tow,
    fpm AND coalesce(component_type_description = 'AT FAULT SCHEME', false)
        AND coalesce(starts_with(cn, 'MC'), false) AND coalesce(liability = 'FAULT', false) AS scheme
  FROM f
), n AS (
  SELECT claim_id,
    count(*) FILTER (WHERE std_tow) AS n_std_total, count(*) FILTER (WHERE std_tow AND agreed) AS n_std_agreed,
    count(*) FILTER (WHERE pre_tow) AS n_pre_total, count(*) FILTER (WHERE pre_tow AND agreed) AS n_pre_agreed,
    count(*) FILTER (WHERE scheme) AS n_scheme_total, count(*) FILTER (WHERE scheme AND agreed) AS n_scheme_agreed
  FROM g GROUP BY claim_id
), x AS (
  SELECT cc.claim_id, cc.subrogated AS sub,
    coalesce(starts_with(upper(trim(cc.claim_number)), 'MC'), false) AS member,
    coalesce(n.n_std_total, 0) AS std_total, coalesce(n.n_std_agreed, 0) AS std_agreed,
    coalesce(n.n_pre_total, 0) AS pre_total, coalesce(n.n_pre_agreed, 0) AS pre_agreed,
    coalesce(n.n_scheme_total, 0) AS scheme_total, coalesce(n.n_scheme_agreed, 0) AS scheme_agreed
  FROM cc LEFT JOIN n ON cc.claim_id = n.claim_id
)
SELECT claim_id,
  CAST(CASE WHEN member AND scheme_total > 0 AND std_total > 0 THEN 1 ELSE 0 END AS INTEGER) AS at_fault_tow_offered,
  CAST(CASE WHEN member AND pre_total > 0 THEN 1 ELSE 0 END AS INTEGER) AS prepaid_tow_offered,
  CAST(CASE WHEN sub AND std_total > 0 AND pre_total = 0 THEN 1 ELSE 0 END AS INTEGER) AS subrogated_tow_offered,
  CAST(CASE WHEN NOT sub AND std_total > 0 AND scheme_total = 0 THEN 1 ELSE 0 END AS INTEGER) AS free_tow_offered,
  CAST(CASE WHEN (member AND scheme_total > 0 AND std_total > 0) OR (member AND pre_total > 0) OR (sub AND std_total > 0 AND pre_total = 0) OR (NOT sub AND std_total > 0 AND scheme_total = 0) THEN 1 ELSE 0 END AS INTEGER) AS any_tow_offered,
  CAST(CASE WHEN member AND scheme_agreed > 0 AND std_agreed > 0 THEN 1 ELSE 0 END AS INTEGER) AS at_fault_tow_accepted,
  CAST(CASE WHEN member AND pre_agreed > 0 THEN 1 ELSE 0 END AS INTEGER) AS prepaid_tow_accepted,
  CAST(CASE WHEN sub AND std_agreed > 0 AND pre_agreed = 0 THEN 1 ELSE 0 END AS INTEGER) AS subrogated_tow_accepted,
  CAST(CASE WHEN NOT sub AND std_agreed > 0 AND scheme_agreed = 0 THEN 1 ELSE 0 END AS INTEGER) AS free_tow_accepted,
  CAST(CASE WHEN (member AND scheme_agreed > 0 AND std_agreed > 0) OR (member AND pre_agreed > 0) OR (sub AND std_agreed > 0 AND pre_agreed = 0) OR (NOT sub AND std_agreed > 0 AND scheme_agreed = 0) THEN 1 ELSE 0 END AS INTEGER) AS any_tow_accepted,
  CAST(CASE WHEN member AND sub AND std_agreed = 1 THEN 1 ELSE 0 END AS INTEGER) AS member_subrogated_tow,
  CASE WHEN std_total + pre_total > 0 THEN 'Y' ELSE 'N' END AS tow_on_claim,
  CASE WHEN std_agreed + pre_agreed > 0 THEN 'Y' ELSE 'N' END AS tow_agreed
FROM x
