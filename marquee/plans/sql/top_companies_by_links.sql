, links AS (SELECT DISTINCT movie_id, company_id, file_date FROM movies_companies WHERE company_id IS NOT NULL),
per_company AS (SELECT company_id, count(*) AS links, count(DISTINCT movie_id) AS movies FROM links GROUP BY company_id),
ranked AS (
  SELECT *, CAST(row_number() OVER (ORDER BY links DESC, company_id ASC) AS INTEGER) AS rank,
         links / (SELECT count(*) FROM links) AS share
  FROM per_company)
SELECT rank, company_id, links, movies, share FROM ranked WHERE rank <= 20
