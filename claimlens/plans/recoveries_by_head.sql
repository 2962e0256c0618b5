-- Recovered amounts per claim in seven head buckets, any status.
WITH r AS (SELECT DISTINCT * FROM recoveries WHERE upper(trim(current_flag)) = 'Y'),
     x AS (SELECT coalesce(claim_id, 0) AS claim_id, allocation_amt, upper(trim(hod_description)) AS h FROM r)
SELECT claim_id,
  CAST(coalesce(sum(CASE WHEN h IN ('FIRST PARTY REPAIRS') THEN allocation_amt END), 0) AS DECIMAL(28,2)) AS recd_repair,
  CAST(coalesce(sum(CASE WHEN h IN ('FIRST PARTY TOTAL LOSS') THEN allocation_amt END), 0) AS DECIMAL(28,2)) AS recd_total_loss,
  CAST(coalesce(sum(CASE WHEN h IN ('FIRST PARTY VEHICLE RECOVERY') THEN allocation_amt END), 0) AS DECIMAL(28,2)) AS recd_tow,
  CAST(coalesce(sum(CASE WHEN h IN ('FIRST PARTY HIRE CAR') THEN allocation_amt END), 0) AS DECIMAL(28,2)) AS recd_hire,
  CAST(coalesce(sum(CASE WHEN h IN ('FIRST PARTY SALVAGE') THEN allocation_amt END), 0) AS DECIMAL(28,2)) AS recd_salvage,
  CAST(coalesce(sum(CASE WHEN h IN ('WINDSCREEN REPAIR', 'WINDSCREEN REPLACE') THEN allocation_amt END), 0) AS DECIMAL(28,2)) AS recd_windscreen,
  CAST(coalesce(sum(CASE WHEN h IS NOT NULL AND h NOT IN ('FIRST PARTY REPAIRS', 'FIRST PARTY TOTAL LOSS', 'FIRST PARTY VEHICLE RECOVERY', 'FIRST PARTY HIRE CAR', 'FIRST PARTY SALVAGE', 'WINDSCREEN REPAIR', 'WINDSCREEN REPLACE') THEN allocation_amt END), 0) AS DECIMAL(28,2)) AS recd_other
FROM x GROUP BY claim_id
