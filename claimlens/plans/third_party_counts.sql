-- Third parties per current claim, and those reachable by phone.
WITH cc AS (
  SELECT DISTINCT claim_id FROM claim_versions WHERE upper(trim(current_flag)) = 'Y'
), tp AS (
  SELECT claim_id, party_id,
         max(CASE WHEN upper(trim(tp_role_description)) IN ('THIRD PARTY VEHICLE DRIVER', 'THIRD PARTY VEHICLE OWNER')
                   AND (coalesce(trim(mobile), '') <> '' OR coalesce(trim(daytime_phone), '') <> '' OR coalesce(trim(evening_phone), '') <> '')
                  THEN 1 ELSE 0 END) AS contact
  FROM claim_parties WHERE upper(trim(current_flag)) = 'Y' AND upper(trim(nature)) = 'THIRD_PARTY'
  GROUP BY claim_id, party_id
), agg AS (
  SELECT claim_id, count(*) AS n, count(*) FILTER (WHERE contact = 1) AS c FROM tp GROUP BY claim_id
)
SELECT cc.claim_id, CAST(nullif(agg.n, 0) AS BIGINT) AS tp_count, CAST(nullif(agg.c, 0) AS BIGINT) AS tp_contactable
FROM cc LEFT JOIN agg ON cc.claim_id = agg.claim_id
