WITH
lines AS (
  SELECT file_date, movieId AS raw_movie_id,
    CASE WHEN regexp_full_match(movieId, '[+-]?[0-9]+') THEN TRY_CAST(movieId AS INTEGER) END AS movie_id,
    title,
    CASE WHEN regexp_full_match(budget, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(budget AS DOUBLE) END AS budget,
    popularity,
    CASE WHEN regexp_full_match(yearReleaseDate, '[+-]?[0-9]+') THEN TRY_CAST(yearReleaseDate AS INTEGER) END AS year_release_date,
    CASE WHEN regexp_full_match(releaseDate, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN TRY_CAST(releaseDate AS DATE) END AS release_date,
    CASE WHEN regexp_full_match(revenue, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(revenue AS DOUBLE) END AS revenue,
    CASE WHEN regexp_full_match(durationTime, '[+-]?[0-9]+') THEN TRY_CAST(durationTime AS INTEGER) END AS duration_time,
    CASE WHEN regexp_full_match(voteAverage, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(voteAverage AS DOUBLE) END AS vote_average,
    CASE WHEN regexp_full_match(voteCount, '[+-]?[0-9]+') THEN TRY_CAST(voteCount AS INTEGER) END AS vote_count
  FROM movie_raw),
versions AS (
  SELECT file_date, movie_id, title, budget, popularity, year_release_date, release_date, revenue,
         duration_time, vote_average, vote_count, count(*) AS n
  FROM lines WHERE movie_id IS NOT NULL
  GROUP BY ALL),
key_groups AS (
  SELECT file_date, movie_id, count(*) AS versions, sum(n) AS lines
  FROM versions GROUP BY ALL),
movies AS (
  SELECT v.movie_id, v.title, v.budget, v.popularity, v.year_release_date, v.release_date,
         v.revenue, v.duration_time, v.vote_average, v.vote_count, v.file_date
  FROM versions v JOIN key_groups k ON v.file_date = k.file_date AND v.movie_id = k.movie_id
  WHERE k.versions = 1),
movie_span AS (
  SELECT movie_id, max(file_date) AS last_file_date, min(file_date) AS first_file_date,
         count(*) AS deliveries
  FROM movies GROUP BY movie_id),
cur AS (
  SELECT m.*, s.first_file_date, s.deliveries
  FROM movies m JOIN movie_span s ON m.movie_id = s.movie_id AND m.file_date = s.last_file_date),
lang_lines AS (
  SELECT file_date,
    CASE WHEN regexp_full_match(languageId, '[+-]?[0-9]+') THEN TRY_CAST(languageId AS INTEGER) END AS language_id,
    languageName
  FROM language_raw),
lang_snap AS (
  SELECT file_date, language_id, min(languageName) AS language_name
  FROM (SELECT DISTINCT file_date, language_id, languageName FROM lang_lines WHERE language_id IS NOT NULL)
  GROUP BY file_date, language_id HAVING count(*) = 1),
languages_d AS (SELECT language_id, language_name FROM lang_snap WHERE file_date = '2024-12-16'),
genres_d AS (SELECT genre_id, max(genre_name) AS genre_name FROM genres WHERE genre_id IS NOT NULL GROUP BY genre_id),
countries_d AS (SELECT country_id, max(country_name) AS country_name FROM countries WHERE country_id IS NOT NULL GROUP BY country_id),
companies_d AS (
  SELECT company_id, file_date, max(company_name) AS company_name
  FROM productions_companies WHERE company_id IS NOT NULL GROUP BY company_id, file_date),
cur_genre AS (
  SELECT DISTINCT c.movie_id, l.genre_id FROM movies_genres l JOIN cur c ON l.movie_id = c.movie_id AND l.file_date = c.file_date
  WHERE l.genre_id IN (SELECT genre_id FROM genres_d)),
cur_country AS (
  SELECT DISTINCT c.movie_id, l.country_id FROM productions_countries l JOIN cur c ON l.movie_id = c.movie_id AND l.file_date = c.file_date
  WHERE l.country_id IN (SELECT country_id FROM countries_d)),
cur_company AS (
  SELECT DISTINCT c.movie_id, l.company_id FROM movies_companies l JOIN cur c ON l.movie_id = c.movie_id AND l.file_date = c.file_date
  WHERE l.company_id IN (SELECT company_id FROM productions_companies)),
cur_language AS (
  SELECT DISTINCT c.movie_id, l.language_id FROM movies_languages l JOIN cur c ON l.movie_id = c.movie_id AND l.file_date = c.file_date
  WHERE l.language_id IN (SELECT language_id FROM languages_d))
