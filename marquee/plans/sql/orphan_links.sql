SELECT 'movies_languages' AS link_table, language_id AS missing_id, count(*) AS link_rows, count(DISTINCT movie_id) AS movies
FROM movies_languages WHERE language_id IS NOT NULL AND language_id NOT IN (SELECT language_id FROM languages_d) GROUP BY ALL
UNION ALL
SELECT 'movies_genres', genre_id, count(*), count(DISTINCT movie_id)
FROM movies_genres WHERE genre_id IS NOT NULL AND genre_id NOT IN (SELECT genre_id FROM genres_d) GROUP BY ALL
UNION ALL
SELECT 'productions_countries', country_id, count(*), count(DISTINCT movie_id)
FROM productions_countries WHERE country_id IS NOT NULL AND country_id NOT IN (SELECT country_id FROM countries_d) GROUP BY ALL
UNION ALL
SELECT 'movies_companies', company_id, count(*), count(DISTINCT movie_id)
FROM movies_companies WHERE company_id IS NOT NULL
  AND company_id NOT IN (SELECT company_id FROM productions_companies WHERE company_id IS NOT NULL) GROUP BY ALL
