-- Version of each claim valid at 2023-12-31 23:59:59, whatever its flag.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY transaction_seq DESC, claim_key DESC) AS rn
  FROM claim_versions
  WHERE eff_start <= TIMESTAMP '2023-12-31 23:59:59' AND TIMESTAMP '2023-12-31 23:59:59' <= eff_end
)
SELECT claim_id, claim_key, transaction_seq, upper(trim(status_code)) AS status_code,
       upper(trim(liability_decision)) AS liability_decision
FROM ranked WHERE rn = 1
