, facts AS (
  SELECT m.movie_id, m.file_date, m.year_release_date AS y,
    EXISTS (SELECT 1 FROM movies_languages l JOIN languages_d USING (language_id) WHERE l.movie_id = m.movie_id AND l.file_date = m.file_date) AS lang,
    EXISTS (SELECT 1 FROM movies_genres l JOIN genres_d USING (genre_id) WHERE l.movie_id = m.movie_id AND l.file_date = m.file_date) AS genre,
    EXISTS (SELECT 1 FROM productions_countries l JOIN countries_d USING (country_id) WHERE l.movie_id = m.movie_id AND l.file_date = m.file_date) AS country,
    EXISTS (SELECT 1 FROM movies_companies l JOIN companies_d USING (company_id, file_date) WHERE l.movie_id = m.movie_id AND l.file_date = m.file_date) AS company
  FROM movies m),
reasoned AS (
  SELECT 'results_movie_genre_language' AS gold_table, movie_id, file_date,
    list_filter([CASE WHEN NOT genre THEN 'genre' END, CASE WHEN NOT lang THEN 'language' END, CASE WHEN coalesce(y < 2000, true) THEN 'year' END], lambda x: x IS NOT NULL) AS reasons
  FROM facts
  UNION ALL
  SELECT 'results_country_prod_company', movie_id, file_date,
    list_filter([CASE WHEN NOT company THEN 'company' END, CASE WHEN NOT country THEN 'country' END, CASE WHEN coalesce(y < 2010, true) THEN 'year' END], lambda x: x IS NOT NULL)
  FROM facts)
SELECT * FROM reasoned WHERE len(reasons) > 0
