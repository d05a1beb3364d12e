SELECT movie_id, file_date, year_release_date, CAST(year(release_date) AS INTEGER) AS release_year, title
FROM cur
WHERE year_release_date IS NOT NULL AND release_date IS NOT NULL AND year_release_date <> year(release_date)
