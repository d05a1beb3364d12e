, ml AS (SELECT DISTINCT movie_id, language_id, file_date FROM movies_languages WHERE language_id IS NOT NULL),
mg AS (SELECT DISTINCT movie_id, genre_id, file_date FROM movies_genres WHERE genre_id IS NOT NULL)
SELECT m.movie_id, d.language_id, g.genre_id, m.title, m.duration_time, m.vote_average, m.release_date,
       d.language_name, g.genre_name, m.file_date AS created_date
FROM movies m
JOIN ml ON ml.movie_id = m.movie_id AND ml.file_date = m.file_date
JOIN languages_d d ON d.language_id = ml.language_id
JOIN mg ON mg.movie_id = m.movie_id AND mg.file_date = m.file_date
JOIN genres_d g ON g.genre_id = mg.genre_id
WHERE m.year_release_date >= 2000
  AND m.file_date = '2024-12-30'
