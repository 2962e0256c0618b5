-- Payee name and type of each current payment allocation.
WITH prov AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY serviceprovider_party_id ORDER BY serviceprovider_key DESC) AS rn
                 FROM providers WHERE upper(trim(current_flag)) = 'Y') WHERE rn = 1
), party AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY party_id ORDER BY link_key DESC) AS rn
                 FROM claim_parties WHERE upper(trim(current_flag)) = 'Y') WHERE rn = 1
)
SELECT p.payment_line_key, p.payee_party_id,
  coalesce(trim(prov.company_name), party.organisation_name, party.forename || ' ' || party.surname) AS payee_name,
  coalesce(prov.service_type, party.partytype_code) AS payee_type
FROM payments p
LEFT JOIN prov ON p.payee_party_id = prov.serviceprovider_party_id
LEFT JOIN party ON p.payee_party_id = party.party_id
WHERE upper(trim(p.current_flag)) = 'Y'
