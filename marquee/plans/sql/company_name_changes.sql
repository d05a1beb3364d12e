, names AS (
  SELECT company_id, file_date,
         coalesce(list_sort(list(DISTINCT company_name) FILTER (WHERE company_name IS NOT NULL)), []::VARCHAR[]) AS new_names
  FROM productions_companies GROUP BY ALL),
prev AS (
  SELECT *, lag(file_date) OVER w AS previous_file_date, lag(new_names) OVER w AS old_names
  FROM names WINDOW w AS (PARTITION BY company_id ORDER BY file_date))
SELECT company_id, file_date, previous_file_date, old_names, new_names
FROM prev WHERE previous_file_date IS NOT NULL AND old_names <> new_names
