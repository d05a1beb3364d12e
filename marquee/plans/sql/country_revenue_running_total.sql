, yearly AS (
  SELECT l.country_id, c.year_release_date, coalesce(sum(c.revenue), 0.0) AS revenue
  FROM cur_country l JOIN cur c ON l.movie_id = c.movie_id
  WHERE c.year_release_date IS NOT NULL
  GROUP BY ALL)
SELECT country_id, year_release_date, revenue,
       sum(revenue) OVER (PARTITION BY country_id ORDER BY year_release_date
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_revenue
FROM yearly
