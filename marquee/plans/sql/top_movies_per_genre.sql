, ranked AS (
  SELECT l.genre_id, c.movie_id, c.title, c.revenue,
         CAST(rank() OVER (PARTITION BY l.genre_id ORDER BY c.revenue DESC) AS INTEGER) AS rank
  FROM cur_genre l JOIN cur c ON l.movie_id = c.movie_id
  WHERE c.revenue IS NOT NULL)
SELECT genre_id, movie_id, rank, title, revenue FROM ranked WHERE rank <= 10
