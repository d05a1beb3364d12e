, pop AS (
  SELECT movie_id, year_release_date, title,
    CASE WHEN regexp_full_match(popularity, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(popularity AS DOUBLE) END AS popularity
  FROM cur),
ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY year_release_date ORDER BY popularity DESC) AS INTEGER) AS rank
  FROM pop WHERE year_release_date IS NOT NULL AND popularity IS NOT NULL)
SELECT year_release_date, movie_id, rank, popularity, title FROM ranked WHERE rank <= 20
