-- State of the bill at the end of every export month, built anew for each month, minus the state one month earlier.
WITH priced AS (
    SELECT CAST(usage_date AS DATE) AS usage_date, trim(resource_id) AS resource_id, export_time, record_id,
           CAST(date_trunc('month', export_time) AS DATE) AS exported,
           round(CAST(CAST(greatest(0.0, round(CAST(CAST(list_cost_usd AS VARCHAR) AS DECIMAL(38,18)), 4)::DOUBLE
                                     - round(CAST(CAST(discount_amount_usd AS VARCHAR) AS DECIMAL(38,18)), 4)::DOUBLE)
                      AS VARCHAR) AS DECIMAL(38,18)), 4)::DOUBLE AS net
    FROM usage_export
),
months AS (SELECT DISTINCT exported AS invoice_month FROM priced),
states AS (
    SELECT m.invoice_month, p.usage_date, p.resource_id, p.net
    FROM months m JOIN priced p ON p.exported <= m.invoice_month
    QUALIFY row_number() OVER (PARTITION BY m.invoice_month, p.usage_date, p.resource_id
                               ORDER BY p.export_time DESC, p.record_id DESC) = 1
),
brought AS (SELECT DISTINCT exported AS invoice_month, usage_date, resource_id FROM priced),
earlier AS (
    SELECT m.invoice_month, max(o.invoice_month) AS before
    FROM months m LEFT JOIN months o ON o.invoice_month < m.invoice_month GROUP BY m.invoice_month
)
SELECT b.invoice_month, CAST(date_trunc('month', b.usage_date) AS DATE) AS usage_month, b.resource_id,
       count(*) FILTER (WHERE old.net IS NULL) AS new_days, count(*) FILTER (WHERE old.net IS NOT NULL) AS corrected_days,
       round(CAST(sum(now.net - coalesce(old.net, 0)) AS DECIMAL(38,12)), 4)::DOUBLE AS amount_usd
FROM brought b
JOIN earlier e USING (invoice_month)
JOIN states now ON now.invoice_month = b.invoice_month AND now.usage_date = b.usage_date AND now.resource_id = b.resource_id
LEFT JOIN states old ON old.invoice_month = e.before AND old.usage_date = b.usage_date AND old.resource_id = b.resource_id
GROUP BY ALL
