, per_genre AS (SELECT genre_id, count(*) AS n FROM cur_genre GROUP BY genre_id),
together AS (
  SELECT a.genre_id AS genre_a, b.genre_id AS genre_b, count(*) AS movies
  FROM cur_genre a JOIN cur_genre b ON a.movie_id = b.movie_id AND a.genre_id < b.genre_id
  GROUP BY ALL)
SELECT t.genre_a, t.genre_b, t.movies, t.movies / (pa.n + pb.n - t.movies) AS jaccard
FROM together t JOIN per_genre pa ON pa.genre_id = t.genre_a JOIN per_genre pb ON pb.genre_id = t.genre_b
