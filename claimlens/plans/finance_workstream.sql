-- Finance view of line of business (no overrides configured).
WITH cc AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY transaction_seq DESC, claim_key DESC) AS rn
                 FROM claim_versions WHERE upper(trim(current_flag)) = 'Y') WHERE rn = 1
), ins AS (
  SELECT * FROM (SELECT claim_id, organisation_name AS insurer,
                        row_number() OVER (PARTITION BY claim_id ORDER BY link_key DESC) AS rn
                 FROM claim_parties WHERE upper(trim(current_flag)) = 'Y' AND upper(trim(nature)) = 'INSURER') WHERE rn = 1
)
SELECT cc.claim_id,
  CASE WHEN starts_with(upper(trim(claim_number)), 'IC') AND starts_with(upper(trim(insurer)), 'NORTHWIND OWN COVER') THEN 'OWN'
       WHEN starts_with(upper(trim(claim_number)), 'IC') AND insurer IS NOT NULL THEN 'PANEL'
       ELSE 'MEMBER' END AS finance_workstream
FROM cc LEFT JOIN ins ON cc.claim_id = ins.claim_id
