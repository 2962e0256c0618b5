-- Repair-debt jobs and recovery reserve per status band and finance workstream.
WITH cc AS (SELECT DISTINCT claim_id FROM claim_versions WHERE upper(trim(current_flag)) = 'Y'),
jobs AS (
  SELECT DISTINCT claim_id, job_id FROM job_components
  WHERE upper(trim(current_flag)) = 'Y' AND upper(trim(job_party_type)) = 'FIRST PARTY' AND upper(trim(job_type)) = 'MOTOR'
    AND claim_id IN (SELECT claim_id FROM cc)
),
pr_src AS (SELECT claim_id, job_id, hod_id, reserve_amount AS pr FROM reserves WHERE upper(trim(current_flag)) = 'Y'),
rr_src AS (SELECT claim_id, job_id, hod_id, reserve_recovery_amount AS rr FROM reserves WHERE upper(trim(current_flag)) = 'Y'),
pp_src AS (SELECT claim_id, job_id, hod_id, allocation_amount AS pp FROM payments
           WHERE upper(trim(current_flag)) = 'Y' AND cancelled_yyyymm IS NULL AND stopped_yyyymm IS NULL AND rejected_yyyymm IS NULL),
rp_src AS (SELECT claim_id, job_id, hod_id, allocation_amt AS rp, banked_date FROM (SELECT DISTINCT * FROM recoveries)
           WHERE upper(trim(current_flag)) = 'Y' AND financial_status_key = 12 AND include_in_total),
fin AS (
SELECT j.claim_id, j.job_id,
  CAST(coalesce((SELECT sum(pr) FROM pr_src s WHERE s.claim_id = j.claim_id AND s.job_id = j.job_id AND s.hod_id = 11), 0) AS DECIMAL(28,2)) AS pr_repair,
  CAST(coalesce((SELECT sum(pr) FROM pr_src s WHERE s.claim_id = j.claim_id AND s.job_id = j.job_id AND s.hod_id = 9), 0) AS DECIMAL(28,2)) AS pr_hire,
  CAST(coalesce((SELECT sum(pr) FROM pr_src s WHERE s.claim_id = j.claim_id AND s.job_id = j.job_id AND s.hod_id = 10), 0) AS DECIMAL(28,2)) AS pr_tow,
  CAST(coalesce((SELECT sum(pr) FROM pr_src s WHERE s.claim_id = j.claim_id AND s.job_id = j.job_id AND s.hod_id = 13), 0) AS DECIMAL(28,2)) AS pr_storage,
  CAST(coalesce((SELECT sum(rr) FROM rr_src s WHERE s.claim_id = j.claim_id AND s.job_id = j.job_id AND s.hod_id = 11), 0) AS DECIMAL(28,2)) AS rr_repair,
  CAST(coalesce((SELECT sum(rr) FROM rr_src s WHERE s.claim_id = j.claim_id AND s.job_id = j.job_id AND s.hod_id = 9), 0) AS DECIMAL(28,2)) AS rr_hire,
  CAST(coalesce((SELECT sum(rr) FROM rr_src s WHERE s.claim_id = j.claim_id AND s.job_id = j.job_id AND s.hod_id = 10), 0) AS DECIMAL(28,2)) AS rr_tow,
  CAST(coalesce((SELECT sum(rr) FROM rr_src s WHERE s.claim_id = j.claim_id AND s.job_id = j.job_id AND s.hod_id = 13), 0) AS DECIMAL(28,2)) AS rr_storage,
  CAST(coalesce((SELECT sum(pp) FROM pp_src s WHERE s.claim_id = j.claim_id AND s.job_id = j.job_id AND s.hod_id = 11), 0) AS DECIMAL(28,2)) AS pp_repair,
  CAST(coalesce((SELECT sum(pp) FROM pp_src s WHERE s.claim_id = j.claim_id AND s.job_id = j.job_id AND s.hod_id = 9), 0) AS DECIMAL(28,2)) AS pp_hire,
  CAST(coalesce((SELECT sum(pp) FROM pp_src s WHERE s.claim_id = j.claim_id AND s.job_id = j.job_id AND s.hod_id = 10), 0) AS DECIMAL(28,2)) AS pp_tow,
  CAST(coalesce((SELECT sum(pp) FROM pp_src s WHERE s.claim_id = j.claim_id AND s.job_id = j.job_id AND s.hod_id = 13), 0) AS DECIMAL(28,2)) AS pp_storage,
  CAST(coalesce((SELECT sum(rp) FROM rp_src s WHERE s.claim_id = j.claim_id AND s.job_id = j.job_id AND s.hod_id = 11), 0) AS DECIMAL(28,2)) AS rp_repair,
  CAST(coalesce((SELECT sum(rp) FROM rp_src s WHERE s.claim_id = j.claim_id AND s.job_id = j.job_id AND s.hod_id = 9), 0) AS DECIMAL(28,2)) AS rp_hire,
  CAST(coalesce((SELECT sum(rp) FROM rp_src s WHERE s.claim_id = j.claim_id AND s.job_id = j.job_id AND s.hod_id = 10), 0) AS DECIMAL(28,2)) AS rp_tow,
  CAST(coalesce((SELECT sum(rp) FROM rp_src s WHERE s.claim_id = j.claim_id AND s.job_id = j.job_id AND s.hod_id = 13), 0) AS DECIMAL(28,2)) AS rp_storage,
  CAST(coalesce((SELECT sum(rp) FROM rp_src s WHERE s.claim_id = j.claim_id AND s.job_id = j.job_id), 0) AS DECIMAL(28,2)) AS rp_all,
  (SELECT max(banked_date) FROM rp_src s WHERE s.claim_id = j.claim_id AND s.job_id = j.job_id) AS recovered_date
FROM jobs j)
, d AS (
  SELECT claim_id, max(transaction_date) AS outlay_date FROM negotiations
  WHERE upper(trim(current_flag)) = 'Y' AND upper(trim(negotiation_type_code)) = 'RECOVERY'
    AND status IS NOT NULL AND upper(trim(status)) <> 'REJECTED'
  GROUP BY claim_id
), x AS (
  SELECT fin.*, d.outlay_date, date_diff('day', CAST(d.outlay_date AS DATE), DATE '2024-07-03') AS days
  FROM fin LEFT JOIN d ON fin.claim_id = d.claim_id
)
, cc2 AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY transaction_seq DESC, claim_key DESC) AS rn
                 FROM claim_versions WHERE upper(trim(current_flag)) = 'Y') WHERE rn = 1
), ins AS (
  SELECT * FROM (SELECT claim_id, organisation_name AS insurer, row_number() OVER (PARTITION BY claim_id ORDER BY link_key DESC) AS rn
                 FROM claim_parties WHERE upper(trim(current_flag)) = 'Y' AND upper(trim(nature)) = 'INSURER') WHERE rn = 1
), fw AS (
  SELECT cc2.claim_id,
    CASE WHEN starts_with(upper(trim(claim_number)), 'IC') AND starts_with(upper(trim(insurer)), 'NORTHWIND OWN COVER') THEN 'OWN'
         WHEN starts_with(upper(trim(claim_number)), 'IC') AND insurer IS NOT NULL THEN 'PANEL'
         ELSE 'MEMBER' END AS finance_workstream
  FROM cc2 LEFT JOIN ins ON cc2.claim_id = ins.claim_id
), st AS (
SELECT claim_id, job_id, rr_repair,
  CASE WHEN pr_repair > 0 AND outlay_date IS NULL THEN 'Reserved'
       WHEN pp_repair IN (18, 24, 48, 72) THEN 'TL Fee Paid'
       WHEN pr_repair = 0 AND rr_repair = 0 AND rp_repair > 0 THEN 'Recovered'
       WHEN pp_repair > 0 AND rr_repair > 0 AND outlay_date IS NULL THEN 'Outlay Not Requested'
       WHEN rr_repair > 0 AND days BETWEEN 1 AND 30 THEN '0-30 Days'
       WHEN rr_repair > 0 AND days BETWEEN 31 AND 60 THEN '31-60 Days'
       WHEN rr_repair > 0 AND days BETWEEN 61 AND 90 THEN '61-90 Days'
       WHEN rr_repair > 0 AND days BETWEEN 91 AND 120 THEN '91-120 Days'
       WHEN rr_repair > 0 AND days BETWEEN 121 AND 1095 THEN '121-3 years'
       WHEN rr_repair > 0 AND days > 1095 THEN '3 years +'
       WHEN rr_repair = 0 AND pp_repair = 0 AND rp_repair = 0 THEN 'Zero Claim'
  END AS recovery_status
FROM x
)
SELECT st.recovery_status, fw.finance_workstream, count(*) AS jobs, CAST(sum(st.rr_repair) AS DECIMAL(38,2)) AS rr_repair
FROM st LEFT JOIN fw ON st.claim_id = fw.claim_id GROUP BY ALL
