-- Current reserve and recovery reserve per claim in seven head buckets.
WITH r AS (SELECT *, upper(trim(hod_description)) AS h FROM reserves WHERE upper(trim(current_flag)) = 'Y')
SELECT claim_id,
  CAST(coalesce(sum(CASE WHEN h IN ('FIRST PARTY REPAIRS') THEN reserve_amount END), 0) AS DECIMAL(28,2)) AS res_repair,
  CAST(coalesce(sum(CASE WHEN h IN ('FIRST PARTY TOTAL LOSS') THEN reserve_amount END), 0) AS DECIMAL(28,2)) AS res_total_loss,
  CAST(coalesce(sum(CASE WHEN h IN ('FIRST PARTY VEHICLE RECOVERY') THEN reserve_amount END), 0) AS DECIMAL(28,2)) AS res_tow,
  CAST(coalesce(sum(CASE WHEN h IN ('FIRST PARTY HIRE CAR') THEN reserve_amount END), 0) AS DECIMAL(28,2)) AS res_hire,
  CAST(coalesce(sum(CASE WHEN h IN ('FIRST PARTY SALVAGE') THEN reserve_amount END), 0) AS DECIMAL(28,2)) AS res_salvage,
  CAST(coalesce(sum(CASE WHEN h IN ('WINDSCREEN REPAIR', 'WINDSCREEN REPLACE') THEN reserve_amount END), 0) AS DECIMAL(28,2)) AS res_windscreen,
  CAST(coalesce(sum(CASE WHEN h IS NOT NULL AND h NOT IN ('FIRST PARTY REPAIRS', 'FIRST PARTY TOTAL LOSS', 'FIRST PARTY VEHICLE RECOVERY', 'FIRST PARTY HIRE CAR', 'FIRST PARTY SALVAGE', 'WINDSCREEN REPAIR', 'WINDSCREEN REPLACE') THEN reserve_amount END), 0) AS DECIMAL(28,2)) AS res_other,
  CAST(coalesce(sum(CASE WHEN h IN ('FIRST PARTY REPAIRS') THEN reserve_recovery_amount END), 0) AS DECIMAL(28,2)) AS rec_repair,
  CAST(coalesce(sum(CASE WHEN h IN ('FIRST PARTY TOTAL LOSS') THEN reserve_recovery_amount END), 0) AS DECIMAL(28,2)) AS rec_total_loss,
  CAST(coalesce(sum(CASE WHEN h IN ('FIRST PARTY VEHICLE RECOVERY') THEN reserve_recovery_amount END), 0) AS DECIMAL(28,2)) AS rec_tow,
  CAST(coalesce(sum(CASE WHEN h IN ('FIRST PARTY HIRE CAR') THEN reserve_recovery_amount END), 0) AS DECIMAL(28,2)) AS rec_hire,
  CAST(coalesce(sum(CASE WHEN h IN ('FIRST PARTY SALVAGE') THEN reserve_recovery_amount END), 0) AS DECIMAL(28,2)) AS rec_salvage,
  CAST(coalesce(sum(CASE WHEN h IN ('WINDSCREEN REPAIR', 'WINDSCREEN REPLACE') THEN reserve_recovery_amount END), 0) AS DECIMAL(28,2)) AS rec_windscreen,
  CAST(coalesce(sum(CASE WHEN h IS NOT NULL AND h NOT IN ('FIRST PARTY REPAIRS', 'FIRST PARTY TOTAL LOSS', 'FIRST PARTY VEHICLE RECOVERY', 'FIRST PARTY HIRE CAR', 'FIRST PARTY SALVAGE', 'WINDSCREEN REPAIR', 'WINDSCREEN REPLACE') THEN reserve_recovery_amount END), 0) AS DECIMAL(28,2)) AS rec_other
FROM r GROUP BY claim_id
