-- Current payment allocations with stopped payments negated.
SELECT payment_line_key, payment_id, claim_id, job_id, status_description,
  CASE WHEN upper(trim(status_description)) = 'STOPPED' THEN -payment_total ELSE payment_total END AS signed_total,
  CASE WHEN upper(trim(status_description)) = 'STOPPED' THEN -allocation_amount ELSE allocation_amount END AS signed_allocation
FROM payments WHERE upper(trim(current_flag)) = 'Y'
