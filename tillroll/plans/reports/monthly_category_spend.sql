-- uses: spending_lines
WITH totals AS (
    SELECT household_id, date_trunc('month', day) AS first_day, category, count(*) AS lines, sum(cents)::BIGINT AS cents
    FROM spending_lines
    WHERE day IS NOT NULL
    GROUP BY ALL
)
SELECT
    this.household_id, strftime(this.first_day, '%Y-%m') AS month, this.category, this.lines, this.cents,
    this.cents / nullif(sum(this.cents) OVER (PARTITION BY this.household_id, this.first_day), 0) AS share,
    this.cents - coalesce(previous.cents, 0) AS change_cents
FROM totals this
LEFT JOIN totals previous
    ON previous.household_id = this.household_id AND previous.category = this.category
    AND previous.first_day + INTERVAL 1 MONTH = this.first_day
