SELECT l.genre_id, count(*) AS movies, CAST(sum(c.vote_count) AS BIGINT) AS total_votes,
       sum(c.vote_average * c.vote_count) / sum(c.vote_count) AS weighted_rating
FROM cur_genre l JOIN cur c ON l.movie_id = c.movie_id
WHERE c.vote_average IS NOT NULL AND c.vote_count > 0
GROUP BY l.genre_id
