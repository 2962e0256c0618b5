-- Rows cleared and kept per claim closed more than three years before 2024-07-03 12:00.
WITH expired AS (
  SELECT claim_id, closed_date FROM (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY transaction_seq DESC, claim_key DESC) AS rn
                                     FROM claim_versions WHERE upper(trim(current_flag)) = 'Y')
  WHERE rn = 1 AND upper(trim(status_code)) = 'CLOSED' AND closed_date < TIMESTAMP '2021-07-03 12:00:00'
),
needed AS (SELECT DISTINCT party_id FROM claim_parties WHERE claim_id IS NOT NULL AND claim_id NOT IN (SELECT claim_id FROM expired))
SELECT claim_id, closed_date,
  (SELECT count(*) FROM claim_parties p WHERE p.claim_id = e.claim_id AND p.party_id NOT IN (SELECT party_id FROM needed)) AS party_rows,
  (SELECT count(*) FROM claim_parties p WHERE p.claim_id = e.claim_id AND p.party_id IN (SELECT party_id FROM needed)) AS kept_rows,
  (SELECT count(*) FROM claim_versions v WHERE v.claim_id = e.claim_id) + (SELECT count(*) FROM complaints c WHERE c.claim_id = e.claim_id) AS text_rows
FROM expired e
