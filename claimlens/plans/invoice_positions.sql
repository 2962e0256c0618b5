-- Invoices, gross and last invoice date per claim and invoice slice.
WITH l AS (
  SELECT *, upper(trim(invoice_category)) AS cat, upper(trim(ledger_type)) AS lt, upper(trim(invoice_status)) AS st
  FROM (SELECT DISTINCT * FROM invoice_lines WHERE upper(trim(current_flag)) = 'Y' AND claim_id IS NOT NULL)
), s AS (
  SELECT *,
    CASE WHEN (cat IS NULL OR cat = 'REPAIR COST') AND lt = 'PURCHASE' AND st <> 'REJECTED' THEN 'repair_purchase'
         WHEN (cat IS NULL OR cat = 'REPAIR COST') AND lt = 'SALE' AND st = 'ACTIVE' THEN 'repair_active'
         WHEN (cat IS NULL OR cat IN ('REPAIR COST', 'OUTLAY')) AND lt = 'SALE' AND st = 'AUTHORISED' THEN 'repair_raised'
         WHEN cat = 'HIRE COST' AND lt = 'SALE' AND st = 'ACTIVE' THEN 'hire_active'
         WHEN cat = 'HIRE COST' AND lt = 'SALE' AND st = 'AUTHORISED' THEN 'hire_raised'
         WHEN cat IN ('SERVICE PROVISION FEE', 'RECOVERY', 'TOW OUTLAY') AND lt = 'PURCHASE' AND st <> 'REJECTED' THEN 'tow_purchase'
         WHEN cat IN ('SERVICE PROVISION FEE', 'RECOVERY', 'TOW OUTLAY') AND lt = 'SALE' AND st = 'ACTIVE' THEN 'tow_active'
         WHEN cat IN ('SERVICE PROVISION FEE', 'RECOVERY', 'TOW OUTLAY') AND lt = 'SALE' AND st = 'AUTHORISED' THEN 'tow_raised'
    END AS slice
  FROM l
)
SELECT claim_id, slice,
  CAST(CASE WHEN slice IN ('tow_active', 'tow_raised') THEN count(*) ELSE count(DISTINCT invoice_id) END AS BIGINT) AS invoices,
  CAST(sum(CASE WHEN slice <> 'repair_raised' OR upper(trim(charge_type)) IN ('REPAIR', 'OTHERFEES') THEN gross_amt END) AS DECIMAL(28,2)) AS gross,
  max(invoice_date) AS last_date
FROM s WHERE slice IS NOT NULL GROUP BY claim_id, slice
