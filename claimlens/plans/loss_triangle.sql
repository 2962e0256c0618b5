-- Paid and reserved amounts of each incident quarter's claims at the end of every quarter until 2024-07-03 12:00.
WITH cc AS (
  SELECT claim_id, date_trunc('quarter', coalesce(incident_date, notification_date)) AS q
  FROM (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY transaction_seq DESC, claim_key DESC) AS rn
        FROM claim_versions WHERE upper(trim(current_flag)) = 'Y')
  WHERE rn = 1 AND coalesce(incident_date, notification_date) IS NOT NULL
),
cells AS (
  SELECT q, d, q + to_months(3 * (CAST(d AS INTEGER) + 1)) AS t, (SELECT count(*) FROM cc WHERE cc.q = x.q) AS claims
  FROM (SELECT DISTINCT q FROM cc) x, range(0, 200) r(d)
  WHERE q + to_months(3 * (CAST(d AS INTEGER) + 1)) <= TIMESTAMP '2024-07-03 12:00:00'
),
paid AS (
  SELECT c.q, c.d, sum(p.allocation_amount) AS paid
  FROM cells c JOIN cc ON cc.q = c.q JOIN payments p ON p.claim_id = cc.claim_id AND p.issued_date < c.t
  WHERE upper(trim(p.current_flag)) = 'Y' AND cancelled_yyyymm IS NULL AND stopped_yyyymm IS NULL AND rejected_yyyymm IS NULL
  GROUP BY ALL
),
reserved AS (
  SELECT q, d, sum(reserve_amount) AS reserved FROM (
    SELECT c.q, c.d, r.reserve_amount,
           row_number() OVER (PARTITION BY c.q, c.d, r.claim_id, r.reserve_id ORDER BY r.transaction_date DESC, r.reserve_line_key DESC) AS rn
    FROM cells c JOIN cc ON cc.q = c.q JOIN reserves r ON r.claim_id = cc.claim_id AND r.transaction_date < c.t
  ) WHERE rn = 1 GROUP BY ALL
)
SELECT CAST(q AS DATE) AS incident_quarter, CAST(d AS INTEGER) AS development, claims,
       CAST(coalesce(paid, 0) AS DECIMAL(28,2)) AS paid, CAST(coalesce(reserved, 0) AS DECIMAL(28,2)) AS reserved,
       CAST(coalesce(paid, 0) + coalesce(reserved, 0) AS DECIMAL(28,2)) AS incurred
FROM cells LEFT JOIN paid USING (q, d) LEFT JOIN reserved USING (q, d)
