-- Every payment with its converted values and the error of each column, if it has one.
WITH cleaned AS (
    SELECT *,
        regexp_replace(paid_on, '^(\d\d)/(\d\d)/(\d{4})$', '\3-\2-\1') AS iso_date,
        replace(CASE
            WHEN regexp_full_match(amount, '-?\d+([.,]\d+)?') THEN amount
            WHEN regexp_full_match(amount, '-?\d{1,3}(\.\d{3})+,\d+') THEN replace(amount, '.', '')
        END, ',', '.') AS plain_amount
    FROM legacy_payments
)
SELECT *,
    if(iso_date >= '0001', try_cast(iso_date AS DATE), NULL) AS day,
    try_cast(regexp_replace(plain_amount, '(\.\d{3})\d+', '\1') AS DECIMAL(38, 3)) AS exact_amount,
    if(abs(exact_amount) < 9999999999.995, exact_amount::DECIMAL(12, 2), NULL) AS money,
    upper(trim(currency, ' ')) AS currency_code,
    CASE
        WHEN regexp_full_match(iso_date, '\d{4}-\d\d-\d\d') IS NOT TRUE THEN 'date_format'
        WHEN day IS NULL THEN 'date_invalid'
    END AS date_error,
    CASE
        WHEN plain_amount IS NULL THEN 'amount_format'
        WHEN money IS NULL THEN 'amount_overflow'
        WHEN money <= 0 THEN 'amount_not_positive'
    END AS amount_error,
    if(regexp_full_match(currency_code, '[A-Z]{3}'), NULL, 'currency_format') AS currency_error,
    nullif(concat_ws(',', amount_error, currency_error, date_error), '') AS errors
FROM cleaned
