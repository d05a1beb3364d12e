SELECT l.genre_id, c.year_release_date, count(*) AS movies, avg(c.vote_average) AS avg_vote,
       sum(c.revenue) AS total_revenue
FROM cur_genre l JOIN cur c ON l.movie_id = c.movie_id
WHERE c.year_release_date IS NOT NULL
GROUP BY ALL
