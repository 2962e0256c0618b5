-- Reserve, recovery reserve, paid and recovered per first-party motor job on a current claim.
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
SELECT * FROM fin
