-- Each customer's group: everyone reachable through shared emails, or shared names in one country.
WITH RECURSIVE accounts AS (
    SELECT customer_id, @comparable_text(name) AS name, @comparable_text(email) AS email,
           ifnull(@comparable_text(country), 'nigeria') AS country
    FROM src_customers
), holds AS (
    SELECT customer_id, [email] AS shared FROM accounts WHERE email <> ''
    UNION ALL SELECT customer_id, [name, country] FROM accounts WHERE name <> ''
), anchored AS (
    SELECT customer_id, min(customer_id) OVER (PARTITION BY shared) AS anchor FROM holds
), links AS (
    SELECT customer_id AS here, anchor AS there FROM anchored UNION SELECT anchor, customer_id FROM anchored
), reached(customer_id, origin) AS (
    SELECT customer_id, customer_id FROM accounts
    UNION
    SELECT there, origin FROM reached JOIN links ON here = customer_id WHERE origin < there
), members AS (
    SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY ALL
)
SELECT customer_id, group_id, count(*) OVER together AS group_size,
       ifnull(sum(total_revenue) OVER together, 0) AS group_revenue
FROM members LEFT JOIN @agg_user_revenue() USING (customer_id)
WINDOW together AS (PARTITION BY group_id)
