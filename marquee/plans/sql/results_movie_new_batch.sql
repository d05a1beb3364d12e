, dated AS (
  SELECT m.year_release_date, c.country_name, p.company_name, m.budget, m.revenue,
         m.file_date = '2024-12-30' OR pc.file_date = '2024-12-30' OR mc.file_date = '2024-12-30' OR p.file_date = '2024-12-30' AS added
  FROM movies m
  JOIN productions_countries pc ON pc.movie_id = m.movie_id
  JOIN countries c ON c.country_id = pc.country_id
  JOIN movies_companies mc ON mc.movie_id = m.movie_id
  JOIN productions_companies p ON p.company_id = mc.company_id
  WHERE greatest(m.file_date, pc.file_date, mc.file_date, p.file_date) <= '2024-12-30')
SELECT year_release_date, country_name, company_name, budget, revenue, count(*) AS added_rows
FROM dated WHERE added GROUP BY ALL
