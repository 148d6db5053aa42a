WITH payable AS (
  SELECT upper(trim(coalesce(invoice.currency, ''), <<white_space>>)) AS currency,
    invoice.total_amount AS amount,
    try_cast(invoice.invoice_date AS DATE) AS billed_on,
    lower(trim(invoice.payment_terms, <<white_space>>)) AS terms
  FROM sheet_records
  WHERE isfinite(invoice.total_amount) AND regexp_full_match(invoice.invoice_date, '(19|20)\d\d-\d\d-\d\d')
)
SELECT currency,
  date_trunc('week', CASE
    WHEN regexp_full_match(terms, 'net \d{1,3}|\d{1,3} days') THEN billed_on + regexp_extract(terms, '\d+')::INTEGER
    WHEN terms = 'end of month' THEN last_day(billed_on)
    ELSE billed_on
  END)::DATE AS week_start,
  count(*) AS invoice_count,
  sum(amount) AS amount_due
FROM payable
WHERE billed_on IS NOT NULL
GROUP BY 1, 2
