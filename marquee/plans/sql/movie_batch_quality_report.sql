, first_load AS (SELECT movie_id, min(file_date) AS first_fd FROM movies GROUP BY movie_id),
per_line AS (
  SELECT file_date, count(*) AS raw_lines, count(*) FILTER (WHERE movie_id IS NULL) AS bad_id_lines
  FROM lines GROUP BY file_date),
per_key AS (
  SELECT k.file_date,
         count(*) FILTER (WHERE k.versions = 1) AS loaded_rows,
         coalesce(sum(k.lines) FILTER (WHERE k.versions > 1), 0) AS conflict_lines,
         coalesce(sum(k.lines - 1) FILTER (WHERE k.versions = 1), 0) AS repeat_lines,
         count(*) FILTER (WHERE k.versions = 1 AND f.first_fd = k.file_date) AS new_movies,
         count(*) FILTER (WHERE k.versions = 1 AND f.first_fd < k.file_date) AS redelivered_movies
  FROM key_groups k LEFT JOIN first_load f ON f.movie_id = k.movie_id
  GROUP BY k.file_date)
SELECT p.file_date, CAST(p.raw_lines AS BIGINT) AS raw_lines,
       CAST(coalesce(k.loaded_rows, 0) AS BIGINT) AS loaded_rows,
       CAST(p.bad_id_lines AS BIGINT) AS bad_id_lines,
       CAST(coalesce(k.conflict_lines, 0) AS BIGINT) AS conflict_lines,
       CAST(coalesce(k.repeat_lines, 0) AS BIGINT) AS repeat_lines,
       CAST(coalesce(k.new_movies, 0) AS BIGINT) AS new_movies,
       CAST(coalesce(k.redelivered_movies, 0) AS BIGINT) AS redelivered_movies
FROM per_line p LEFT JOIN per_key k ON p.file_date = k.file_date
