-- The distinct known types that each receipt paid for.
-- uses: spending_lines
SELECT DISTINCT place || file_id AS basket, type FROM spending_lines WHERE cents > 0 AND type <> 'Other'
