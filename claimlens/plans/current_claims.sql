-- Present version of every claim: current rows, highest transaction_seq then claim_key.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY transaction_seq DESC, claim_key DESC) AS rn
  FROM claim_versions WHERE upper(trim(current_flag)) = 'Y'
)
SELECT claim_id, claim_key, claim_number, upper(trim(status_code)) AS status_code,
       upper(trim(liability_decision)) AS liability_decision, notification_date, subrogated
FROM ranked WHERE rn = 1
