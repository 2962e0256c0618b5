-- Recovery demands raised by authorised sale invoices in the outlay categories.
WITH l AS (SELECT DISTINCT * FROM invoice_lines WHERE upper(trim(current_flag)) = 'Y'),
cc AS (SELECT DISTINCT claim_id FROM claim_versions WHERE upper(trim(current_flag)) = 'Y'),
users AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_party_id
                        ORDER BY CASE WHEN upper(trim(current_flag)) = 'Y' THEN 1 ELSE 0 END DESC, eff_start DESC, user_key DESC) AS rn
                 FROM staff) WHERE rn = 1
)
SELECT l.invoice_line_key, l.claim_id, l.invoice_id, l.invoice_number,
  upper(trim(l.invoice_category)) AS category, upper(trim(l.charge_type)) AS charge_type, l.invoice_type,
  l.gross_amt AS demanded, l.invoice_date AS requested_date, u.full_username AS raised_by, 'Invoice' AS channel
FROM l JOIN users u ON l.performed_by = u.user_party_id
WHERE l.line_effective AND upper(trim(l.ledger_type)) = 'SALE' AND upper(trim(l.invoice_status)) = 'AUTHORISED'
  AND l.charge_type IS NOT NULL
  AND upper(trim(l.invoice_category)) IN ('OUTLAY', 'RECOVERY', 'TOW OUTLAY', 'MEMBER TOW OUTLAY', 'TOW/REPAIR REFERRAL OUTLAY')
  AND l.claim_id IN (SELECT claim_id FROM cc)
