-- Outlay demanded from each insurer of the other side, and what was recovered and is expected on the same claims.
WITH cc AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY transaction_seq DESC, claim_key DESC) AS rn
                 FROM claim_versions WHERE upper(trim(current_flag)) = 'Y') WHERE rn = 1
),
invoiced AS (
  SELECT l.claim_id, sum(gross_amt) AS amount
  FROM (SELECT DISTINCT ON (invoice_line_key) * FROM invoice_lines WHERE upper(trim(current_flag)) = 'Y') l JOIN cc ON cc.claim_id = l.claim_id
  WHERE line_effective AND upper(trim(ledger_type)) = 'SALE' AND upper(trim(invoice_status)) = 'AUTHORISED'
    AND upper(trim(invoice_category)) = CASE WHEN upper(trim(cc.claim_number)) LIKE 'MC%' THEN 'RECOVERY' ELSE 'OUTLAY' END
  GROUP BY l.claim_id
),
negotiated AS (
  SELECT claim_id, sum(demand_amt) AS amount FROM negotiations
  WHERE upper(trim(current_flag)) = 'Y' AND upper(trim(negotiation_type_code)) = 'RECOVERY' AND upper(trim(status)) <> 'REJECTED'
  GROUP BY claim_id
),
demanded AS (SELECT * FROM invoiced UNION ALL SELECT * FROM negotiated WHERE claim_id NOT IN (SELECT claim_id FROM invoiced)),
recovered AS (
  SELECT claim_id, sum(allocation_amt) AS recovered
  FROM (SELECT DISTINCT ON (recovery_line_key) * FROM recoveries WHERE upper(trim(current_flag)) = 'Y')
  WHERE financial_status_key = 12 AND include_in_total GROUP BY claim_id
),
expected AS (SELECT claim_id, sum(reserve_recovery_amount) AS expected FROM reserves WHERE upper(trim(current_flag)) = 'Y' GROUP BY claim_id)
SELECT nullif(upper(trim(tp_insurer)), '') AS insurer, count(*) AS claims, coalesce(sum(amount), 0) AS demanded,
       coalesce(sum(recovered), 0) AS recovered, coalesce(sum(expected), 0) AS expected,
       CAST(coalesce(sum(recovered), 0) AS DOUBLE) / CAST(nullif(sum(amount), 0) AS DOUBLE) AS recovered_share
FROM demanded JOIN cc USING (claim_id) LEFT JOIN recovered USING (claim_id) LEFT JOIN expected USING (claim_id)
GROUP BY 1
