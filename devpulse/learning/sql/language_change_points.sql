WITH splits AS (
    SELECT
        language_name,
        event_date,
        count(*) OVER earlier AS n1,
        sum(repos) OVER earlier AS s1,
        count(*) OVER later AS n2,
        sum(repos) OVER later AS s2
    FROM daily_language_series
    WINDOW
        earlier AS (
            PARTITION BY language_name ORDER BY event_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ),
        later AS (PARTITION BY language_name ORDER BY event_date DESC)
)
SELECT language_name, event_date AS change_date, s1 / n1 AS mean_before, s2 / n2 AS mean_after
FROM splits
WHERE n1 >= 28 AND n2 >= 28
QUALIFY row_number() OVER (
    PARTITION BY language_name ORDER BY (s1 * s1 * n2 + s2 * s2 * n1) / (n1 * n2) DESC, event_date
) = 1
