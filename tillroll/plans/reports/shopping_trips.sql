-- uses: purchases
WITH timed AS (
    SELECT *, day + time::TIME AS moment FROM purchases WHERE day IS NOT NULL AND time IS NOT NULL
), marked AS (
    SELECT *, moment > lag(moment) OVER (PARTITION BY household_id ORDER BY moment) + INTERVAL 90 MINUTE AS starts
    FROM timed
)
SELECT
    household_id, min(moment) AS started_at, max(moment) AS ended_at, count(DISTINCT (place, file_id)) AS receipts,
    count(DISTINCT place)::INT AS stores, sum(cents)::BIGINT AS cents
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY household_id ORDER BY moment) AS trip FROM marked)
GROUP BY household_id, trip
