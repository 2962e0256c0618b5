-- Error, abandoned and cleansed credit amounts of invoice recovery demands.
WITH l AS (SELECT DISTINCT * FROM invoice_lines WHERE upper(trim(current_flag)) = 'Y'),
cc AS (SELECT DISTINCT claim_id FROM claim_versions WHERE upper(trim(current_flag)) = 'Y'),
d AS (
  SELECT l.*, upper(trim(credit_note_reason)) AS r, coalesce(gross_amt, 0) AS g,
         coalesce(upper(trim(invoice_type)) = 'CREDIT', false) AS credit
  FROM l
  WHERE l.line_effective AND upper(trim(l.ledger_type)) = 'SALE' AND upper(trim(l.invoice_status)) = 'AUTHORISED'
    AND l.charge_type IS NOT NULL
    AND upper(trim(l.invoice_category)) IN ('OUTLAY', 'RECOVERY', 'TOW OUTLAY', 'MEMBER TOW OUTLAY', 'TOW/REPAIR REFERRAL OUTLAY')
    AND l.claim_id IN (SELECT claim_id FROM cc) AND l.performed_by IN (SELECT user_party_id FROM staff)
)
SELECT invoice_line_key,
  CAST(CASE WHEN credit AND r IN ('OUTLAY_AMENDMENT', 'OUTLAY_REDIRECTION') THEN g ELSE 0 END AS DECIMAL(18,2)) AS error_amt,
  CAST(CASE WHEN credit AND r IS NOT NULL AND r NOT IN ('OUTLAY_AMENDMENT', 'OUTLAY_REDIRECTION') THEN g ELSE 0 END AS DECIMAL(18,2)) AS abandoned_amt,
  CAST(CASE WHEN credit AND r IN ('OUTLAY_AMENDMENT', 'OUTLAY_REDIRECTION') THEN g ELSE 0 END
       + CASE WHEN credit AND r IN ('DISCOUNT', 'COMSETTLEMENT') THEN g ELSE 0 END AS DECIMAL(18,2)) AS cleansed_amt
FROM d
