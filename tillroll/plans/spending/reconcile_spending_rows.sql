-- The last step is counted on the twelve-column rows themselves.
-- uses: purchases, attach_discounts, store_b_values, receipt_dates, classify_longest
-- uses: normalize_store_a, normalize_store_b
WITH zeroed AS (
    SELECT 'A' AS place, file_id, line_no, cost = 0 AS is_zero FROM attach_discounts
    UNION SELECT 'B', file_id, line_no, discount_value IS NULL FROM store_b_values
), shown_rows AS (
    SELECT place, file_id, line_no, count(*) AS times
    FROM (FROM normalize_store_a UNION ALL FROM normalize_store_b)
    GROUP BY ALL
), lines AS (
    SELECT
        place, cents, if(is_zero, 0, cents) AS shown, if(place = 'A', coalesce(printed_dates, 0), 1) AS dates,
        greatest(matches, 1) AS keywords, coalesce(times, 0) AS times
    FROM purchases
    JOIN zeroed USING (place, file_id, line_no)
    LEFT JOIN shown_rows USING (place, file_id, line_no)
    LEFT JOIN (SELECT file_id, count(*) AS printed_dates FROM receipt_dates GROUP BY ALL) USING (file_id)
    LEFT JOIN classify_longest USING (item_name)
)
SELECT
    place, sum(cents)::BIGINT AS paid_cents, sum(shown - cents)::BIGINT AS zeroed_cents,
    sum(if(dates = 0, -shown, 0))::BIGINT AS undated_cents,
    sum(if(dates > 1, shown * (dates - 1), 0))::BIGINT AS extra_date_cents,
    sum(shown * dates * (keywords - 1))::BIGINT AS extra_keyword_cents,
    sum(shown * (times - dates * keywords))::BIGINT AS refetched_cents,
    sum(shown * times)::BIGINT AS shown_cents
FROM lines
GROUP BY place
