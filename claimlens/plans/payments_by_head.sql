-- Requested and approved payments per claim in seven head buckets (requested remainder includes tow).
WITH p AS (SELECT *, upper(trim(hod_description)) AS h FROM payments WHERE upper(trim(current_flag)) = 'Y')
SELECT claim_id,
  CAST(coalesce(sum(CASE WHEN h IN ('FIRST PARTY REPAIRS') THEN requested_amount END), 0) AS DECIMAL(28,2)) AS req_repair,
  CAST(coalesce(sum(CASE WHEN h IN ('FIRST PARTY TOTAL LOSS') THEN requested_amount END), 0) AS DECIMAL(28,2)) AS req_total_loss,
  CAST(coalesce(sum(CASE WHEN h IN ('FIRST PARTY VEHICLE RECOVERY') THEN requested_amount END), 0) AS DECIMAL(28,2)) AS req_tow,
  CAST(coalesce(sum(CASE WHEN h IN ('FIRST PARTY HIRE CAR') THEN requested_amount END), 0) AS DECIMAL(28,2)) AS req_hire,
  CAST(coalesce(sum(CASE WHEN h IN ('FIRST PARTY SALVAGE') THEN requested_amount END), 0) AS DECIMAL(28,2)) AS req_salvage,
  CAST(coalesce(sum(CASE WHEN h IN ('WINDSCREEN REPAIR', 'WINDSCREEN REPLACE') THEN requested_amount END), 0) AS DECIMAL(28,2)) AS req_windscreen,
  CAST(coalesce(sum(CASE WHEN h IS NOT NULL AND h NOT IN ('FIRST PARTY REPAIRS', 'FIRST PARTY TOTAL LOSS', 'FIRST PARTY HIRE CAR', 'FIRST PARTY SALVAGE', 'WINDSCREEN REPAIR', 'WINDSCREEN REPLACE') THEN requested_amount END), 0) AS DECIMAL(28,2)) AS req_other,
  CAST(coalesce(sum(CASE WHEN h IN ('FIRST PARTY REPAIRS') THEN approved_amount END), 0) AS DECIMAL(28,2)) AS appr_repair,
  CAST(coalesce(sum(CASE WHEN h IN ('FIRST PARTY TOTAL LOSS') THEN approved_amount END), 0) AS DECIMAL(28,2)) AS appr_total_loss,
  CAST(coalesce(sum(CASE WHEN h IN ('FIRST PARTY VEHICLE RECOVERY') THEN approved_amount END), 0) AS DECIMAL(28,2)) AS appr_tow,
  CAST(coalesce(sum(CASE WHEN h IN ('FIRST PARTY HIRE CAR') THEN approved_amount END), 0) AS DECIMAL(28,2)) AS appr_hire,
  CAST(coalesce(sum(CASE WHEN h IN ('FIRST PARTY SALVAGE') THEN approved_amount END), 0) AS DECIMAL(28,2)) AS appr_salvage,
  CAST(coalesce(sum(CASE WHEN h IN ('WINDSCREEN REPAIR', 'WINDSCREEN REPLACE') THEN approved_amount END), 0) AS DECIMAL(28,2)) AS appr_windscreen,
  CAST(coalesce(sum(CASE WHEN h IS NOT NULL AND h NOT IN ('FIRST PARTY REPAIRS', 'FIRST PARTY TOTAL LOSS', 'FIRST PARTY VEHICLE RECOVERY', 'FIRST PARTY HIRE CAR', 'FIRST PARTY SALVAGE', 'WINDSCREEN REPAIR', 'WINDSCREEN REPLACE') THEN approved_amount END), 0) AS DECIMAL(28,2)) AS appr_other,
  CAST(coalesce(sum(approved_amount), 0) AS DECIMAL(28,2)) AS appr_total
FROM p GROUP BY claim_id
