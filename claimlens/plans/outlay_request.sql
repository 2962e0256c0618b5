-- Channel, total and latest date of the repair outlay demand per current claim.
WITH cc AS (
  SELECT claim_id, starts_with(upper(trim(claim_number)), 'MC') AS member
  FROM (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY transaction_seq DESC, claim_key DESC) AS rn
        FROM claim_versions WHERE upper(trim(current_flag)) = 'Y') WHERE rn = 1
), lines AS (
  SELECT DISTINCT * FROM invoice_lines
  WHERE upper(trim(current_flag)) = 'Y' AND line_effective AND upper(trim(ledger_type)) = 'SALE' AND upper(trim(invoice_status)) = 'AUTHORISED'
), inv AS (
  SELECT l.claim_id, sum(gross_amt) AS amt, max(invoice_date) AS d
  FROM lines l JOIN cc ON l.claim_id = cc.claim_id
  WHERE upper(trim(invoice_category)) = CASE WHEN coalesce(cc.member, false) THEN 'RECOVERY' ELSE 'OUTLAY' END
  GROUP BY l.claim_id
), neg AS (
  SELECT claim_id, sum(demand_amt) AS amt, max(transaction_date) AS d FROM negotiations
  WHERE upper(trim(current_flag)) = 'Y' AND upper(trim(negotiation_type_code)) = 'RECOVERY'
    AND status IS NOT NULL AND upper(trim(status)) <> 'REJECTED'
  GROUP BY claim_id
)
SELECT cc.claim_id,
  CASE WHEN inv.claim_id IS NOT NULL THEN 'Invoice' WHEN neg.claim_id IS NOT NULL THEN 'Negotiation' END AS channel,
  CAST(CASE WHEN inv.claim_id IS NOT NULL THEN inv.amt WHEN neg.claim_id IS NOT NULL THEN neg.amt END AS DECIMAL(28,2)) AS amount,
  CASE WHEN inv.claim_id IS NOT NULL THEN inv.d WHEN neg.claim_id IS NOT NULL THEN neg.d END AS requested_date
FROM cc LEFT JOIN inv ON cc.claim_id = inv.claim_id LEFT JOIN neg ON cc.claim_id = neg.claim_id
