WITH g AS (
  SELECT *, count(*) AS copies FROM sessions
  WHERE session_id IS NOT NULL AND session_id <> 'n/a'
  GROUP BY ALL
)
SELECT session_id, CAST(sum(copies) AS BIGINT) AS "rows", CAST(count(DISTINCT date) AS BIGINT) AS days,
       CAST(sum(copies - 1) AS BIGINT) AS identical_rows
FROM g GROUP BY session_id HAVING sum(copies) > 1
