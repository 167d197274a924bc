-- uses: clean_sheet_rows
WITH sourced AS (
    SELECT sheet.*, rates.rate, rates.rate_date, CASE
        WHEN sheet.currency = 'PLN' THEN 'home'
        WHEN ex_rate > 0 THEN 'own'
        WHEN rate IS NOT NULL THEN 'table'
        ELSE 'none'
    END AS rate_source
    FROM clean_sheet_rows sheet
    ASOF LEFT JOIN (SELECT DISTINCT * FROM fx_rates WHERE rate > 0 AND isfinite(rate)) rates
        ON sheet.currency = rates.currency AND sheet.day >= rates.rate_date
), rated AS (
    SELECT *, CASE rate_source WHEN 'home' THEN 1 WHEN 'own' THEN ex_rate ELSE rate END AS used_rate FROM sourced
)
SELECT
    row_no, currency, used_rate AS ex_rate, rate_source,
    CASE WHEN rate_source = 'table' THEN rate_date END AS rate_date, cost * used_rate AS amount_pln
FROM rated
