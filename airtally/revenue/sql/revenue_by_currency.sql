-- Monthly amounts per standard currency.
SELECT @month_of(transaction_date) AS month, code AS currency, count(*) AS transactions, sum(amount) AS total_amount,
       count(DISTINCT raw) AS spellings, count(*) - count(raw) AS defaulted
FROM (SELECT transaction_date, amount, currency AS raw, @currency_code(currency) AS code FROM @billing())
GROUP BY ALL
