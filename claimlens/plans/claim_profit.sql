-- Anticipated (reserve less recovery reserve) and actual (recovered less approved) profit per claim.
WITH l AS (
  SELECT claim_id, upper(trim(hod_description)) AS h, reserve_amount AS r, reserve_recovery_amount AS rr,
         CAST(NULL AS DECIMAL(18,2)) AS a, CAST(NULL AS DECIMAL(18,2)) AS p
  FROM reserves WHERE upper(trim(current_flag)) = 'Y'
  UNION ALL
  SELECT claim_id, upper(trim(hod_description)), NULL, NULL, approved_amount, NULL
  FROM payments WHERE upper(trim(current_flag)) = 'Y'
  UNION ALL
  SELECT coalesce(claim_id, 0), upper(trim(hod_description)), NULL, NULL, NULL, allocation_amt
  FROM (SELECT DISTINCT * FROM recoveries WHERE upper(trim(current_flag)) = 'Y')
)
SELECT claim_id,
  CAST(coalesce(sum(r) FILTER (WHERE h = 'FIRST PARTY REPAIRS'), 0) - coalesce(sum(rr) FILTER (WHERE h = 'FIRST PARTY REPAIRS'), 0) AS DECIMAL(28,2)) AS anticipated_repair,
  CAST(coalesce(sum(p) FILTER (WHERE h = 'FIRST PARTY REPAIRS'), 0) - coalesce(sum(a) FILTER (WHERE h = 'FIRST PARTY REPAIRS'), 0) AS DECIMAL(28,2)) AS actual_repair,
  CAST(coalesce(sum(r) FILTER (WHERE h = 'FIRST PARTY VEHICLE RECOVERY'), 0) - coalesce(sum(rr) FILTER (WHERE h = 'FIRST PARTY VEHICLE RECOVERY'), 0) AS DECIMAL(28,2)) AS anticipated_tow,
  CAST(coalesce(sum(p) FILTER (WHERE h = 'FIRST PARTY VEHICLE RECOVERY'), 0) - coalesce(sum(a) FILTER (WHERE h = 'FIRST PARTY VEHICLE RECOVERY'), 0) AS DECIMAL(28,2)) AS actual_tow,
  CAST(coalesce(sum(r) FILTER (WHERE h = 'FIRST PARTY HIRE CAR'), 0) - coalesce(sum(rr) FILTER (WHERE h = 'FIRST PARTY HIRE CAR'), 0) AS DECIMAL(28,2)) AS anticipated_hire,
  CAST(coalesce(sum(p) FILTER (WHERE h = 'FIRST PARTY HIRE CAR'), 0) - coalesce(sum(a) FILTER (WHERE h = 'FIRST PARTY HIRE CAR'), 0) AS DECIMAL(28,2)) AS actual_hire
FROM l GROUP BY claim_id
