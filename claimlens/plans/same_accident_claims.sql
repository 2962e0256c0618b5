-- Pairs of current claims that share a registration and lie at most one day apart.
WITH RECURSIVE cc AS (
  SELECT claim_id, upper(trim(claim_number)) AS number, upper(trim(external_reference)) AS reference,
         CAST(coalesce(incident_date, notification_date) AS DATE) AS day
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
),
vehicles AS (
  SELECT DISTINCT claim_id, regexp_replace(upper(registration), '\s', '', 'g') AS vehicle
  FROM claim_parties WHERE upper(trim(current_flag)) = 'Y' AND trim(registration) <> ''
)
SELECT a.claim_id AS first_claim_id, b.claim_id AS second_claim_id, count(DISTINCT va.vehicle) AS shared_vehicles,
       abs(date_diff('day', a.day, b.day)) AS days_apart,
       EXISTS (SELECT 1 FROM reached r WHERE r.origin = a.claim_id AND r.claim = b.claim_id) AS already_linked
FROM cc a JOIN vehicles va ON va.claim_id = a.claim_id
JOIN vehicles vb ON vb.vehicle = va.vehicle
JOIN cc b ON b.claim_id = vb.claim_id AND a.claim_id < b.claim_id AND abs(date_diff('day', a.day, b.day)) <= 1
GROUP BY ALL
