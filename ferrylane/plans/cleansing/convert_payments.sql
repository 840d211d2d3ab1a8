WITH payments AS {{validated_payments}}
SELECT payment_id, day AS paid_on, money AS amount, currency_code AS currency
FROM payments
WHERE errors IS NULL AND (SELECT 100 * count(errors) <= count(*) FROM payments)
