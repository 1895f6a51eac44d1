WITH marked AS (
    SELECT *, claim_status IS DISTINCT FROM lag(claim_status) OVER in_order AS starts
    FROM bookings WHERE claim_status IS NOT NULL
    WINDOW in_order AS (PARTITION BY claim_id ORDER BY booked_at, movement_id)
),
spells AS (
    SELECT claim_id, spell_no::INT AS spell_no, claim_status, min(booked_at) AS valid_from, count(*) AS movement_count
    FROM (
        SELECT *, sum(starts::INT) OVER (PARTITION BY claim_id ORDER BY booked_at, movement_id) AS spell_no FROM marked
    )
    GROUP BY ALL
)
SELECT claim_id, spell_no, claim_status, valid_from, lead(valid_from) OVER in_order AS valid_to, movement_count,
    claim_status = 'Open' AND bool_or(claim_status = 'Closed') OVER in_order AS reopened
FROM spells
WINDOW in_order AS (PARTITION BY claim_id ORDER BY spell_no)
