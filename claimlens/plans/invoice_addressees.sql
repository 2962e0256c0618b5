-- Display name of each current invoice line's addressee.
WITH lines AS (SELECT DISTINCT invoice_line_key, invoice_to_party_id FROM invoice_lines WHERE upper(trim(current_flag)) = 'Y'),
party AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY party_id ORDER BY link_key DESC) AS rn
                 FROM claim_parties WHERE upper(trim(current_flag)) = 'Y') WHERE rn = 1
)
SELECT l.invoice_line_key, l.invoice_to_party_id,
  CASE WHEN upper(trim(p.partytype_code)) IN ('INSURER', 'ORGANISATION') THEN p.organisation_name
       WHEN upper(trim(p.partytype_code)) = 'COMPANY' THEN p.companyname
       WHEN upper(trim(p.partytype_code)) IN ('DRIVER', 'PERSON') THEN p.forename || ' ' || p.surname END AS addressee
FROM lines l LEFT JOIN party p ON l.invoice_to_party_id = p.party_id
