, pc AS (SELECT DISTINCT movie_id, country_id, file_date FROM productions_countries WHERE country_id IS NOT NULL),
mc AS (SELECT DISTINCT movie_id, company_id, file_date FROM movies_companies WHERE company_id IS NOT NULL)
SELECT m.movie_id, pc.country_id, mc.company_id, m.title, m.budget, m.revenue, m.release_date,
       m.duration_time, k.company_name, c.country_name, m.file_date AS created_date
FROM movies m
JOIN pc ON pc.movie_id = m.movie_id AND pc.file_date = m.file_date
JOIN countries_d c ON c.country_id = pc.country_id
JOIN mc ON mc.movie_id = m.movie_id AND mc.file_date = m.file_date
JOIN companies_d k ON k.company_id = mc.company_id AND k.file_date = m.file_date
WHERE m.year_release_date >= 2010
  AND m.file_date = '2024-12-30'
