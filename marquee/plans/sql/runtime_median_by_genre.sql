SELECT l.genre_id, count(*) AS movies, CAST(median(c.duration_time) AS DOUBLE) AS median_runtime
FROM cur_genre l JOIN cur c ON l.movie_id = c.movie_id
WHERE c.duration_time > 0
GROUP BY l.genre_id
