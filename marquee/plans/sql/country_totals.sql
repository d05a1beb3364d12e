, results_movie AS (
  SELECT m.year_release_date, c.country_name, k.company_name, m.budget, m.revenue
  FROM movies m
  JOIN productions_countries pc ON m.movie_id = pc.movie_id
  JOIN countries c ON pc.country_id = c.country_id
  JOIN movies_companies mc ON m.movie_id = mc.movie_id
  JOIN productions_companies k ON mc.company_id = k.company_id)
SELECT country_name, count(country_name) AS total_movie, sum(budget) AS total_budget,
       sum(revenue) AS total_revenue
FROM results_movie GROUP BY country_name ORDER BY total_revenue DESC NULLS LAST
