, a AS (SELECT * FROM movies WHERE file_date = '2024-12-23'),
b AS (SELECT * FROM movies WHERE file_date = '2024-12-30')
SELECT coalesce(a.movie_id, b.movie_id) AS movie_id,
  CASE WHEN a.movie_id IS NULL THEN 'added' WHEN b.movie_id IS NULL THEN 'dropped'
       WHEN (a.title, a.budget, a.popularity, a.year_release_date, a.release_date, a.revenue,
             a.duration_time, a.vote_average, a.vote_count)
            IS NOT DISTINCT FROM
            (b.title, b.budget, b.popularity, b.year_release_date, b.release_date, b.revenue,
             b.duration_time, b.vote_average, b.vote_count) THEN 'same'
       ELSE 'changed' END AS status
FROM a FULL OUTER JOIN b ON a.movie_id = b.movie_id
