SELECT 'sessions' AS table_name,
       CAST(sum(copies) AS BIGINT) AS "rows",
       CAST(coalesce(sum(copies) FILTER (WHERE session_id IS NULL), 0) AS BIGINT) AS null_session,
       CAST(coalesce(sum(copies) FILTER (WHERE session_id = 'n/a'), 0) AS BIGINT) AS sentinel_session,
       CAST(coalesce(sum(copies) FILTER (WHERE session_id = ''), 0) AS BIGINT) AS empty_session,
       CAST(coalesce(sum(copies) FILTER (WHERE date IS NULL OR NOT regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR CAST(try_strptime(date, '%Y-%m-%d') AS DATE) IS NULL), 0) AS BIGINT) AS bad_date,
       CAST(sum(copies - 1) AS BIGINT) AS repeated
FROM (SELECT *, count(*) AS copies FROM sessions GROUP BY ALL) g
UNION ALL
SELECT 'interactions' AS table_name,
       CAST(sum(copies) AS BIGINT) AS "rows",
       CAST(coalesce(sum(copies) FILTER (WHERE session_id IS NULL), 0) AS BIGINT) AS null_session,
       CAST(coalesce(sum(copies) FILTER (WHERE session_id = 'n/a'), 0) AS BIGINT) AS sentinel_session,
       CAST(coalesce(sum(copies) FILTER (WHERE session_id = ''), 0) AS BIGINT) AS empty_session,
       CAST(coalesce(sum(copies) FILTER (WHERE date IS NULL OR NOT regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR CAST(try_strptime(date, '%Y-%m-%d') AS DATE) IS NULL), 0) AS BIGINT) AS bad_date,
       CAST(sum(copies - 1) AS BIGINT) AS repeated
FROM (SELECT *, count(*) AS copies FROM interactions GROUP BY ALL) g
