SELECT file_date, count(*) AS row_count FROM movies GROUP BY file_date
