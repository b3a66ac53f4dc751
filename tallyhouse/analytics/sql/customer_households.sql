WITH RECURSIVE links AS (
    SELECT customer_id, unnest([
        'address ' || upper(address_line1 || chr(1) || coalesce(address_line2, '') || chr(1) || postal_code),
        'email ' || upper(email1), 'email ' || upper(email2), 'phone ' || phone1, 'phone ' || phone2, 'phone ' || phone3
    ]) AS link
    FROM dim_customer_load WHERE is_current
), spokes AS (
    SELECT customer_id, min(customer_id) OVER (PARTITION BY link) AS hub FROM links WHERE link IS NOT NULL
), neighbours(a, b) AS (
    SELECT customer_id, hub FROM spokes UNION SELECT hub, customer_id FROM spokes
), reached(customer_id, other) AS (
    SELECT customer_id, customer_id FROM links
    UNION
    SELECT customer_id, b FROM reached JOIN neighbours ON a = other
)
SELECT customer_id, min(other) AS household_id, count(*) AS household_size FROM reached GROUP BY customer_id
