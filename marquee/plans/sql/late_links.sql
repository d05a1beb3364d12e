, pairs AS (
  SELECT 'movies_languages' AS link_table, movie_id, file_date, count(*) AS link_rows FROM movies_languages GROUP BY ALL
  UNION ALL SELECT 'movies_genres', movie_id, file_date, count(*) FROM movies_genres GROUP BY ALL
  UNION ALL SELECT 'productions_countries', movie_id, file_date, count(*) FROM productions_countries GROUP BY ALL
  UNION ALL SELECT 'movies_companies', movie_id, file_date, count(*) FROM movies_companies GROUP BY ALL)
SELECT p.link_table, p.movie_id, p.file_date,
       EXISTS (SELECT 1 FROM movies e WHERE e.movie_id = p.movie_id AND e.file_date < p.file_date) AS earlier_delivery,
       p.link_rows
FROM pairs p
WHERE NOT EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = p.movie_id AND m.file_date = p.file_date)
