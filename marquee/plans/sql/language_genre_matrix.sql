SELECT CAST(l.language_id AS BIGINT) AS language_id, g.genre_id, count(DISTINCT l.movie_id) AS movies
FROM cur_language l JOIN cur_genre g ON l.movie_id = g.movie_id
GROUP BY ALL
