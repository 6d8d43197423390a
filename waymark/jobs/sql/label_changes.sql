WITH steps AS (
    SELECT url, fetch_id, fetched_at, lag(fetch_id) OVER (PARTITION BY url ORDER BY fetched_at, fetch_id) AS earlier_id
    FROM $label_responses QUALIFY earlier_id IS NOT NULL
), codes AS (
    SELECT DISTINCT fetch_id AS listed_in, code_insee FROM $extract_labels WHERE code_insee <> ''
), later AS (
    SELECT url, fetch_id, fetched_at, code_insee FROM steps JOIN codes ON listed_in = fetch_id
), earlier AS (
    SELECT url, fetch_id, fetched_at, code_insee FROM steps JOIN codes ON listed_in = earlier_id
)
SELECT *, 'gained' AS direction FROM (FROM later EXCEPT FROM earlier)
UNION ALL SELECT *, 'lost' FROM (FROM earlier EXCEPT FROM later)
