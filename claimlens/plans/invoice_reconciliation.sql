-- Suppliers' invoices against the live payments made on them.
WITH lines AS (
  SELECT invoice_id, sum(CASE WHEN upper(trim(invoice_type)) = 'CREDIT' THEN -gross_amt ELSE gross_amt END) AS billed
  FROM (SELECT DISTINCT ON (invoice_line_key) * FROM invoice_lines WHERE upper(trim(current_flag)) = 'Y')
  WHERE upper(trim(ledger_type)) = 'PURCHASE' AND line_effective AND upper(trim(invoice_status)) <> 'REJECTED'
  GROUP BY invoice_id
),
paid AS (
  SELECT invoice_id, sum(allocation_amount) AS paid, count(DISTINCT payment_id) AS payments
  FROM payments WHERE upper(trim(current_flag)) = 'Y' AND invoice_id IS NOT NULL
    AND cancelled_yyyymm IS NULL AND stopped_yyyymm IS NULL AND rejected_yyyymm IS NULL
  GROUP BY invoice_id
),
x AS (
  SELECT invoice_id, l.invoice_id IS NOT NULL AS has_lines, coalesce(billed, 0) AS billed, coalesce(paid, 0) AS paid, coalesce(payments, 0) AS payments
  FROM lines l FULL JOIN paid p USING (invoice_id)
)
SELECT invoice_id, billed, paid, payments, billed - paid AS difference,
       CASE WHEN NOT has_lines THEN 'NO INVOICE' WHEN payments = 0 THEN 'UNPAID' WHEN billed = paid THEN 'PAID'
            WHEN billed > paid THEN 'PART PAID' ELSE 'OVERPAID' END AS result
FROM x
