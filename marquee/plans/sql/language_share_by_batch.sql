, batch_movies AS (SELECT file_date, count(*) AS n FROM movies GROUP BY file_date),
linked AS (
  SELECT DISTINCT l.file_date, l.language_id, l.movie_id
  FROM movies_languages l JOIN movies m ON l.movie_id = m.movie_id AND l.file_date = m.file_date
  WHERE l.language_id IN (SELECT language_id FROM languages_d))
SELECT k.file_date, k.language_id, count(*) AS movies, count(*) / b.n AS share
FROM linked k JOIN batch_movies b ON k.file_date = b.file_date
GROUP BY k.file_date, k.language_id, b.n
