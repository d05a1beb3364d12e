SELECT file_date, raw_movie_id AS movieId, 'bad_id' AS reason, count(*) AS lines
FROM lines WHERE movie_id IS NULL GROUP BY ALL
UNION ALL
SELECT l.file_date, l.raw_movie_id, 'conflict', count(*)
FROM lines l JOIN key_groups k ON l.file_date = k.file_date AND l.movie_id = k.movie_id
WHERE k.versions > 1 GROUP BY ALL
