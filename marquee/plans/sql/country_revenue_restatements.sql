, links AS (
  SELECT DISTINCT movie_id, country_id, file_date FROM productions_countries
  WHERE country_id IN (SELECT country_id FROM countries_d)),
dated AS (
  SELECT a.movie_id, a.file_date, coalesce(a.revenue, 0) AS revenue, max(b.file_date) AS previous
  FROM movies a LEFT JOIN movies b ON b.movie_id = a.movie_id AND b.file_date < a.file_date
  GROUP BY a.movie_id, a.file_date, a.revenue),
moves AS (
  SELECT v.file_date, l.country_id, CASE WHEN previous IS NULL THEN revenue ELSE 0 END AS new,
         CASE WHEN previous IS NULL THEN 0 ELSE revenue END AS corrected
  FROM dated v JOIN links l ON l.movie_id = v.movie_id AND l.file_date = v.file_date
  UNION ALL
  SELECT v.file_date, l.country_id, 0, -p.revenue
  FROM dated v JOIN dated p ON p.movie_id = v.movie_id AND p.file_date = v.previous
  JOIN links l ON l.movie_id = p.movie_id AND l.file_date = p.file_date),
batches AS (
  SELECT file_date, country_id, sum(new) AS new_revenue, sum(corrected) AS corrected_revenue FROM moves GROUP BY ALL)
SELECT file_date, country_id, new_revenue, corrected_revenue,
       (SELECT sum(e.new_revenue + e.corrected_revenue) FROM batches e
        WHERE e.country_id = b.country_id AND e.file_date <= b.file_date) AS total_revenue
FROM batches b
