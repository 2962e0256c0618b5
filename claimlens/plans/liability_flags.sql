-- Liability decision as 0/1 flags, own-brand third-party insurer, rejection reason.
WITH cc AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY transaction_seq DESC, claim_key DESC) AS rn
                 FROM claim_versions WHERE upper(trim(current_flag)) = 'Y') WHERE rn = 1
)
SELECT claim_id,
  CAST(CASE WHEN upper(trim(liability_decision)) = 'NONFAULT' THEN 1 ELSE 0 END AS INTEGER) AS non_fault,
  CAST(CASE WHEN upper(trim(liability_decision)) = 'SPLIT' THEN 1 ELSE 0 END AS INTEGER) AS split,
  CAST(CASE WHEN upper(trim(liability_decision)) = 'FAULT' THEN 1 ELSE 0 END AS INTEGER) AS fault,
  CAST(CASE WHEN starts_with(upper(trim(tp_insurer)), 'NORTHWIND OWN COVER') THEN 1 ELSE 0 END AS INTEGER) AS own_tp_insurer,
  CASE WHEN subrogated THEN 'N/A' ELSE subro_reject_reason END AS reject_reason
FROM cc
