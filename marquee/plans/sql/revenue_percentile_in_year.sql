SELECT movie_id, year_release_date, revenue,
       percent_rank() OVER (PARTITION BY year_release_date ORDER BY revenue) AS percent_rank
FROM cur WHERE revenue IS NOT NULL AND year_release_date IS NOT NULL
