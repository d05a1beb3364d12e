SELECT l.genre_id, count(*) AS movies, sum(c.budget) AS total_budget, sum(c.revenue) AS total_revenue,
       sum(c.revenue) / sum(c.budget) AS roi
FROM cur_genre l JOIN cur c ON l.movie_id = c.movie_id
WHERE c.budget > 0 AND c.revenue IS NOT NULL
GROUP BY l.genre_id
