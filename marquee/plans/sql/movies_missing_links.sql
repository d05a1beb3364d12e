SELECT c.movie_id, c.file_date,
  NOT EXISTS (SELECT 1 FROM movies_languages l WHERE l.movie_id = c.movie_id AND l.file_date = c.file_date AND l.language_id IS NOT NULL) AS no_language,
  NOT EXISTS (SELECT 1 FROM movies_genres l WHERE l.movie_id = c.movie_id AND l.file_date = c.file_date AND l.genre_id IS NOT NULL) AS no_genre,
  NOT EXISTS (SELECT 1 FROM productions_countries l WHERE l.movie_id = c.movie_id AND l.file_date = c.file_date AND l.country_id IS NOT NULL) AS no_country,
  NOT EXISTS (SELECT 1 FROM movies_companies l WHERE l.movie_id = c.movie_id AND l.file_date = c.file_date AND l.company_id IS NOT NULL) AS no_company
FROM cur c
WHERE no_language OR no_genre OR no_country OR no_company
