, dates AS (SELECT file_date, lag(file_date) OVER (ORDER BY file_date) AS prev FROM (SELECT DISTINCT file_date FROM language_raw)),
pairs AS (SELECT * FROM dates WHERE prev IS NOT NULL),
new_ AS (SELECT p.file_date, s.language_id, s.language_name FROM pairs p JOIN lang_snap s ON s.file_date = p.file_date),
old_ AS (SELECT p.file_date, s.language_id, s.language_name FROM pairs p JOIN lang_snap s ON s.file_date = p.prev)
SELECT coalesce(n.file_date, o.file_date) AS file_date, coalesce(n.language_id, o.language_id) AS language_id,
       CASE WHEN o.language_id IS NULL THEN 'added' WHEN n.language_id IS NULL THEN 'removed' ELSE 'renamed' END AS change,
       o.language_name AS old_name, n.language_name AS new_name
FROM new_ n FULL OUTER JOIN old_ o ON n.file_date = o.file_date AND n.language_id = o.language_id
WHERE o.language_id IS NULL OR n.language_id IS NULL OR o.language_name IS DISTINCT FROM n.language_name
