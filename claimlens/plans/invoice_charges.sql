-- Per invoice: net, VAT, gross and due over current effective lines; gross split by charge type.
WITH l AS (SELECT DISTINCT * FROM invoice_lines WHERE upper(trim(current_flag)) = 'Y' AND line_effective)
SELECT invoice_id,
  CAST(sum(nett_amt) AS DECIMAL(28,2)) AS nett, CAST(sum(vat_amt) AS DECIMAL(28,2)) AS vat,
  CAST(sum(gross_amt) AS DECIMAL(28,2)) AS gross, CAST(sum(invoice_total_due_amt) AS DECIMAL(28,2)) AS due,
  CAST(sum(gross_amt) FILTER (WHERE upper(trim(charge_type)) = 'TOTAL_LOSS') AS DECIMAL(28,2)) AS gross_total_loss,
  CAST(sum(gross_amt) FILTER (WHERE upper(trim(charge_type)) IN ('REPAIR', 'OTHERFEES')) AS DECIMAL(28,2)) AS gross_repair,
  CAST(sum(gross_amt) FILTER (WHERE upper(trim(charge_type)) = 'HIRE_CAR') AS DECIMAL(28,2)) AS gross_hire,
  CAST(sum(gross_amt) FILTER (WHERE upper(trim(charge_type)) = 'TOW_FEE') AS DECIMAL(28,2)) AS gross_tow
FROM l GROUP BY invoice_id
