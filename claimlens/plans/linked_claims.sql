-- Current claims grouped by external references to claim numbers, in both directions and through others.
WITH RECURSIVE cc AS (
  SELECT claim_id, upper(trim(claim_number)) AS number, upper(trim(external_reference)) AS reference
  FROM (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY transaction_seq DESC, claim_key DESC) AS rn
        FROM claim_versions WHERE upper(trim(current_flag)) = 'Y') WHERE rn = 1
),
links AS (
  SELECT a.claim_id AS a, b.claim_id AS b FROM cc a JOIN cc b ON a.reference = b.number AND a.reference <> '' AND a.claim_id <> b.claim_id
),
both_ways AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reached AS (
  SELECT claim_id AS origin, claim_id AS claim FROM cc
  UNION
  SELECT r.origin, w.b FROM reached r JOIN both_ways w ON w.a = r.claim
)
SELECT origin AS claim_id, min(claim) AS group_id, count(*) AS group_size FROM reached GROUP BY origin
