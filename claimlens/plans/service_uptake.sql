-- Ten 0/1 service uptake flags per current claim from gated component counts.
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
    coalesce(status IN ('ASSIGNED','DEPLOYED','ACCEPTED','IN PROGRESS','COMPLETE','ESTIMATED','ESTIMATE AUTHORISED'), false) AS live_repair,
    coalesce(status IN ('ASSIGNED','DEPLOYED','ACCEPTED','IN PROGRESS','COMPLETE'), false) AS live_hire,
    fpm AND component_type_code = 'MOTOR_REPAIR' AS rep,
    fpm AND coalesce(service_type = 'HIRE CAR', false) AS hire,
    fpm AND coalesce(service_type = 'CREDIT HIRE', false) AS chire,
    fpm AND coalesce(service_type = 'RECOVERY AGENTS', false)
        AND upper(provider_name) IN ('ROADLIFT RECOVERY GROUP', 'SWIFTLINE TOWING', 'MOORSIDE VEHICLE RECOVERY') AS std_tow,
    fpm AND coalesce(service_type = 'RECOVERY AGENTS', false) AND upper(provider_name) = 'PREPAID TOW NETWORK' AS pre_tow
  FROM f
), n AS (
  SELECT claim_id,
    count(*) FILTER (WHERE naf AND (rep OR hire OR chire)) AS n_total,
    count(*) FILTER (WHERE naf AND (rep OR hire OR chire) AND agreed) AS n_agreed,
    count(*) FILTER (WHERE naf AND rep AND NOT credit AND live_repair) AS n_sub_live,
    count(*) FILTER (WHERE naf AND hire AND live_hire) AS n_hire_live,
    count(*) FILTER (WHERE naf AND rep AND credit AND live_repair) AS n_credit_live,
    count(*) FILTER (WHERE rep AND credit AND status = 'COMPLETE') AS n_credit_done,
    count(*) FILTER (WHERE naf AND chire AND live_hire) AS n_chire_live,
    count(*) FILTER (WHERE naf AND rep AND credit) AS n_credit_total,
    count(*) FILTER (WHERE naf AND chire) AS n_chire_total,
    count(*) FILTER (WHERE std_tow AND agreed) AS n_std_agreed,
    count(*) FILTER (WHERE pre_tow AND agreed) AS n_pre_agreed
  FROM g GROUP BY claim_id
)
SELECT cc.claim_id,
  CAST(CASE WHEN coalesce(n.n_total, 0) > 0 THEN 1 ELSE 0 END AS INTEGER) AS services_offered,
  CAST(CASE WHEN coalesce(n.n_agreed, 0) > 0 THEN 1 ELSE 0 END AS INTEGER) AS services_accepted,
  CAST(CASE WHEN coalesce(cc.subrogated, false) AND coalesce(n.n_sub_live, 0) > 0 THEN 1 ELSE 0 END AS INTEGER) AS subrogated_repair,
  CAST(CASE WHEN coalesce(cc.subrogated, false) AND coalesce(n.n_hire_live, 0) > 0 THEN 1 ELSE 0 END AS INTEGER) AS subrogated_hire,
  CAST(CASE WHEN coalesce(cc.subrogated, false) AND (coalesce(n.n_sub_live, 0) > 0 OR coalesce(n.n_hire_live, 0) > 0) THEN 1 ELSE 0 END AS INTEGER) AS subrogated_either,
  CAST(CASE WHEN coalesce(NOT cc.subrogated, false) AND (coalesce(n.n_credit_live, 0) > 0 OR coalesce(n.n_credit_done, 0) > 0) THEN 1 ELSE 0 END AS INTEGER) AS credit_repair_accepted,
  CAST(CASE WHEN coalesce(n.n_chire_live, 0) > 0 THEN 1 ELSE 0 END AS INTEGER) AS credit_hire_accepted,
  CAST(CASE WHEN coalesce(n.n_credit_total, 0) > 0 OR coalesce(n.n_chire_total, 0) > 0 THEN 1 ELSE 0 END AS INTEGER) AS any_credit,
  CAST(CASE WHEN coalesce(n.n_std_agreed, 0) > 0 THEN 1 ELSE 0 END AS INTEGER) AS standard_tow_agreed,
  CAST(CASE WHEN coalesce(n.n_pre_agreed, 0) > 0 THEN 1 ELSE 0 END AS INTEGER) AS prepaid_tow_agreed
FROM cc LEFT JOIN n ON cc.claim_id = n.claim_id
