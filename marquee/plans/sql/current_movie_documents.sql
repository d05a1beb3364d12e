, genre_names AS (SELECT genre_id AS id, min(genre_name) AS name FROM genres GROUP BY 1),
country_names AS (SELECT country_id AS id, min(country_name) AS name FROM countries GROUP BY 1),
company_names AS (
  SELECT company_id AS id, min(company_name) AS name FROM productions_companies p
  WHERE file_date = (SELECT max(file_date) FROM productions_companies q WHERE q.company_id = p.company_id)
  GROUP BY 1),
entries AS (
  SELECT movie_id, 'l' AS kind, language_id AS id, language_name AS name FROM cur_language JOIN languages_d USING (language_id)
  UNION ALL SELECT movie_id, 'g', id, name FROM cur_genre JOIN genre_names ON id = genre_id
  UNION ALL SELECT movie_id, 'c', id, name FROM cur_country JOIN country_names ON id = country_id
  UNION ALL SELECT movie_id, 'p', id, name FROM cur_company JOIN company_names ON id = company_id)
SELECT c.movie_id, c.title, c.year_release_date, c.release_date, c.budget, c.revenue, c.duration_time, c.vote_average,
  c.vote_count, c.file_date,
  coalesce((SELECT list({'id': id, 'name': name} ORDER BY id) FROM entries e WHERE e.movie_id = c.movie_id AND kind = 'l'), []) AS languages,
  coalesce((SELECT list({'id': id, 'name': name} ORDER BY id) FROM entries e WHERE e.movie_id = c.movie_id AND kind = 'g'), []) AS genres,
  coalesce((SELECT list({'id': id, 'name': name} ORDER BY id) FROM entries e WHERE e.movie_id = c.movie_id AND kind = 'c'), []) AS countries,
  coalesce((SELECT list({'id': id, 'name': name} ORDER BY id) FROM entries e WHERE e.movie_id = c.movie_id AND kind = 'p'), []) AS companies
FROM cur c
