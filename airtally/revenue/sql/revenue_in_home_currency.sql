-- Monthly revenue as billed and at each transaction's latest rate, with the segment by either total.
WITH quotes AS (
    SELECT code, rate_date, arg_max(rate, rate_id) AS rate
    FROM (SELECT *, @currency_code(entered.currency) AS code FROM exchange_rates AS entered)
    WHERE rate > 0 AND rate_date IS NOT NULL AND code <> '' GROUP BY ALL
), billed AS (
    SELECT *, @currency_code(stored.currency) AS code FROM @billing() AS stored WHERE customer_id IS NOT NULL
), converted AS (
    SELECT customer_id, @month_of(transaction_date) AS month, amount,
           if(billed.code = 'NGN', amount, round(amount::DECIMAL(20,2) * rate, 2)) AS naira
    FROM billed ASOF LEFT JOIN quotes ON billed.code = quotes.code AND transaction_date::DATE >= rate_date
), monthly AS (
    SELECT customer_id, month, ifnull(sum(amount), 0) AS total_revenue, ifnull(sum(naira), 0) AS revenue_ngn,
           count(*) FILTER (amount IS NOT NULL AND naira IS NULL) AS unrated_transactions
    FROM converted GROUP BY ALL
), overall AS (
    SELECT customer_id, sum(total_revenue) AS as_billed, sum(revenue_ngn) AS in_naira FROM monthly GROUP BY ALL
)
SELECT monthly.*, @value_segment(as_billed) AS customer_segment, @value_segment(in_naira) AS segment_ngn,
       customer_segment <> segment_ngn AS segment_changed
FROM monthly JOIN overall USING (customer_id)
