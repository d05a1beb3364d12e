, rows_ AS (
  SELECT 'movies_languages' AS link_table, movie_id, language_id AS id, file_date FROM movies_languages
  UNION ALL SELECT 'movies_genres', movie_id, genre_id, file_date FROM movies_genres
  UNION ALL SELECT 'productions_countries', movie_id, country_id, file_date FROM productions_countries
  UNION ALL SELECT 'movies_companies', movie_id, company_id, file_date FROM movies_companies),
agg AS (
  SELECT link_table, file_date, count(*) AS total_rows,
         count(DISTINCT CASE WHEN id IS NOT NULL THEN (movie_id, id) END) AS distinct_links,
         count(*) FILTER (WHERE id IS NULL) AS null_id_rows,
         count(DISTINCT movie_id) AS movies
  FROM rows_ GROUP BY ALL)
SELECT link_table, file_date, total_rows, distinct_links, null_id_rows,
       total_rows - distinct_links - null_id_rows AS repeat_rows, movies
FROM agg
