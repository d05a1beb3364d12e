, raw AS (
  SELECT r.file_date, f.column_name, f.raw_value, f.parsed_null
  FROM movie_raw r, LATERAL (VALUES
    ('movieId', r.movieId, CASE WHEN regexp_full_match(r.movieId, '[+-]?[0-9]+') THEN TRY_CAST(r.movieId AS INTEGER) END IS NULL),
    ('budget', r.budget, CASE WHEN regexp_full_match(r.budget, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(r.budget AS DOUBLE) END IS NULL),
    ('yearReleaseDate', r.yearReleaseDate, CASE WHEN regexp_full_match(r.yearReleaseDate, '[+-]?[0-9]+') THEN TRY_CAST(r.yearReleaseDate AS INTEGER) END IS NULL),
    ('releaseDate', r.releaseDate, CASE WHEN regexp_full_match(r.releaseDate, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN TRY_CAST(r.releaseDate AS DATE) END IS NULL),
    ('revenue', r.revenue, CASE WHEN regexp_full_match(r.revenue, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(r.revenue AS DOUBLE) END IS NULL),
    ('durationTime', r.durationTime, CASE WHEN regexp_full_match(r.durationTime, '[+-]?[0-9]+') THEN TRY_CAST(r.durationTime AS INTEGER) END IS NULL),
    ('voteAverage', r.voteAverage, CASE WHEN regexp_full_match(r.voteAverage, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(r.voteAverage AS DOUBLE) END IS NULL),
    ('voteCount', r.voteCount, CASE WHEN regexp_full_match(r.voteCount, '[+-]?[0-9]+') THEN TRY_CAST(r.voteCount AS INTEGER) END IS NULL)
  ) AS f(column_name, raw_value, parsed_null))
SELECT file_date, column_name,
       CAST(count(*) FILTER (WHERE coalesce(raw_value, '') <> '' AND parsed_null) AS BIGINT) AS failed_lines,
       CAST(count(*) FILTER (WHERE coalesce(raw_value, '') = '') AS BIGINT) AS empty_lines
FROM raw GROUP BY ALL
