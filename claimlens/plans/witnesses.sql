-- Witnesses of each current claim numbered by party id.
WITH cc AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY transaction_seq DESC, claim_key DESC) AS rn FROM claim_versions WHERE upper(trim(current_flag)) = 'Y') WHERE rn = 1),
w AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY claim_id, party_id ORDER BY link_key DESC) AS rk
                 FROM claim_parties WHERE upper(trim(current_flag)) = 'Y' AND upper(trim(nature)) = 'WITNESS') WHERE rk = 1
)
SELECT CAST(row_number() OVER (PARTITION BY w.claim_id ORDER BY w.party_id) AS INTEGER) AS witness_number,
  w.claim_id, cc.claim_number, w.party_id, w.forename, w.surname, w.postal_address, w.postcode, w.email,
  w.daytime_phone, w.evening_phone, w.mobile
FROM w JOIN cc ON w.claim_id = cc.claim_id
