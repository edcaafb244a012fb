-- uses: latest_lines
WITH written AS (
    SELECT DISTINCT
        line_id,
        report.amount,
        coalesce(lower(trim(status, ' ')) = 'cancelled', false) AS cancelled,
        trim(unnest(string_split(promotion_ids, ',')), ' ') AS code
    FROM latest_lines
),
uses AS (
    SELECT *, amount / count(*) OVER (PARTITION BY line_id) AS part
    FROM written
    WHERE code NOT IN (
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    )
)
SELECT
    code,
    count(*) AS lines,
    avg(cancelled::INTEGER) AS cancel_rate,
    coalesce(sum(part) FILTER (NOT cancelled), 0) AS revenue
FROM uses
GROUP BY code
