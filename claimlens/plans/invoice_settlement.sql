-- Per job and invoice, the maximum of each settlement attribute over current payments.
SELECT job_id, invoice_id, max(payment_method) AS payment_method, max(payee_party_id) AS payee_party_id,
       max(payee_reference) AS payee_reference, max(issued_date) AS cheque_date,
       max(hod_description) AS hod_description, max(status_description) AS reason
FROM payments WHERE upper(trim(current_flag)) = 'Y' AND invoice_id IS NOT NULL
GROUP BY job_id, invoice_id
