WITH payments AS {{validated_payments}}
SELECT payment_id, 'payment' AS sink, day AS paid_on, money AS amount, currency_code AS currency,
    errors
FROM payments WHERE errors IS NULL
UNION ALL SELECT payment_id, 'quarantine', NULL, NULL, NULL, errors
FROM payments WHERE errors IS NOT NULL
