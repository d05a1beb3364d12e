, normed AS (
  SELECT movie_id, year_release_date,
         lower(regexp_replace(regexp_replace(title, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '[ \t\n\x0B\f\r]+', ' ', 'g')) AS norm_title
  FROM cur WHERE title IS NOT NULL AND year_release_date IS NOT NULL)
SELECT norm_title, year_release_date, list_sort(list(movie_id)) AS movie_ids, count(*) AS movies
FROM normed GROUP BY ALL HAVING count(*) >= 2
