WITH payments AS {{validated_payments}}
FROM (
    SELECT payment_id, 'paid_on' AS column_name, paid_on AS raw_value, date_error AS error
    FROM payments
    UNION ALL SELECT payment_id, 'amount', amount, amount_error FROM payments
    UNION ALL SELECT payment_id, 'currency', currency, currency_error FROM payments
)
WHERE error IS NOT NULL
