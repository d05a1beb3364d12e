, yearly AS (
  SELECT l.genre_id, c.year_release_date, coalesce(sum(c.revenue), 0.0) AS revenue
  FROM cur_genre l JOIN cur c ON l.movie_id = c.movie_id
  WHERE c.year_release_date IS NOT NULL
  GROUP BY ALL)
SELECT y.genre_id, y.year_release_date, y.revenue, p.revenue AS prev_revenue,
       CASE WHEN p.revenue <> 0 THEN (y.revenue - p.revenue) / p.revenue END AS growth
FROM yearly y LEFT JOIN yearly p ON p.genre_id = y.genre_id AND p.year_release_date = y.year_release_date - 1
