, ml AS (
  SELECT l.movie_id, l.language_id, max(m.file_date) AS file_date
  FROM movies_languages l JOIN movies m ON m.movie_id = l.movie_id AND m.file_date <= l.file_date
  GROUP BY l.movie_id, l.language_id, l.file_date),
mg AS (
  SELECT l.movie_id, l.genre_id, max(m.file_date) AS file_date
  FROM movies_genres l JOIN movies m ON m.movie_id = l.movie_id AND m.file_date <= l.file_date
  GROUP BY l.movie_id, l.genre_id, l.file_date)
SELECT DISTINCT m.movie_id, d.language_id, g.genre_id, m.title, m.duration_time, m.vote_average, m.release_date,
       d.language_name, g.genre_name, m.file_date AS created_date
FROM movies m
JOIN ml ON ml.movie_id = m.movie_id AND ml.file_date = m.file_date
JOIN languages_d d ON d.language_id = ml.language_id
JOIN mg ON mg.movie_id = m.movie_id AND mg.file_date = m.file_date
JOIN genres_d g ON g.genre_id = mg.genre_id
WHERE m.year_release_date >= 2000
