-- Completed purchases, exact repeats counted once (shared expression).
completed AS (
    SELECT DISTINCT * FROM purchases WHERE lower(trim(status)) = 'completed'
)
