-- Line of business of each current claim.
WITH cc AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY transaction_seq DESC, claim_key DESC) AS rn
                 FROM claim_versions WHERE upper(trim(current_flag)) = 'Y') WHERE rn = 1
), ins AS (
  SELECT * FROM (SELECT claim_id, organisation_name AS insurer,
                        row_number() OVER (PARTITION BY claim_id ORDER BY link_key DESC) AS rn
                 FROM claim_parties WHERE upper(trim(current_flag)) = 'Y' AND upper(trim(nature)) = 'INSURER') WHERE rn = 1
), x AS (
  SELECT cc.claim_id, upper(trim(claim_number)) AS cn, upper(trim(policy_number)) AS pn, ins.insurer
  FROM cc LEFT JOIN ins ON cc.claim_id = ins.claim_id
)
SELECT claim_id,
  CASE WHEN starts_with(cn, 'MC') THEN 'MEMBER'
       WHEN starts_with(cn, 'IC') AND pn IS NOT NULL AND pn <> '' AND (starts_with(pn, 'NWP') OR starts_with(pn, 'NWQ')) THEN 'OWN'
       WHEN starts_with(cn, 'IC') AND pn IS NOT NULL AND pn <> '' THEN 'PANEL'
       WHEN starts_with(cn, 'IC') AND starts_with(upper(trim(insurer)), 'NORTHWIND OWN COVER') THEN 'OWN'
       WHEN starts_with(cn, 'IC') AND insurer IS NOT NULL THEN 'PANEL'
  END AS workstream
FROM x
