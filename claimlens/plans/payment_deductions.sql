-- Each payment's allocations summed less its largest header total, on each current allocation.
SELECT payment_line_key, claim_id, payment_id,
  CAST(sum(allocation_amount) OVER (PARTITION BY claim_id, payment_id) - max(payment_total) OVER (PARTITION BY claim_id, payment_id) AS DECIMAL(28,2)) AS deduction
FROM payments WHERE upper(trim(current_flag)) = 'Y'
