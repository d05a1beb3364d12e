, ends AS (
  SELECT m.movie_id, s.first_file_date, s.last_file_date,
         CAST(l.vote_count AS BIGINT) - CAST(f.vote_count AS BIGINT) AS gain
  FROM movie_span s
  JOIN movies f ON f.movie_id = s.movie_id AND f.file_date = s.first_file_date
  JOIN movies l ON l.movie_id = s.movie_id AND l.file_date = s.last_file_date
  JOIN (SELECT DISTINCT movie_id FROM movies) m ON m.movie_id = s.movie_id
  WHERE s.deliveries >= 2 AND f.vote_count IS NOT NULL AND l.vote_count IS NOT NULL),
ranked AS (SELECT *, CAST(rank() OVER (ORDER BY gain DESC) AS INTEGER) AS rank FROM ends)
SELECT movie_id, rank, gain, first_file_date, last_file_date FROM ranked WHERE rank <= 100
