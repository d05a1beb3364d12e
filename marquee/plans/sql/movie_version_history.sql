, ordered AS (
  SELECT *, lag(file_date) OVER w AS prev_fd,
         lag({'t': title, 'b': budget, 'p': popularity, 'y': year_release_date, 'r': release_date,
              'v': revenue, 'd': duration_time, 'a': vote_average, 'c': vote_count}) OVER w AS prev_vals
  FROM movies WINDOW w AS (PARTITION BY movie_id ORDER BY file_date)),
starts AS (
  SELECT * FROM ordered
  WHERE prev_fd IS NULL OR prev_vals IS DISTINCT FROM
        {'t': title, 'b': budget, 'p': popularity, 'y': year_release_date, 'r': release_date,
         'v': revenue, 'd': duration_time, 'a': vote_average, 'c': vote_count})
SELECT movie_id, file_date AS valid_from,
       lead(file_date) OVER (PARTITION BY movie_id ORDER BY file_date) AS valid_to,
       lead(file_date) OVER (PARTITION BY movie_id ORDER BY file_date) IS NULL AS is_current,
       title, budget, popularity, year_release_date, release_date, revenue, duration_time,
       vote_average, vote_count
FROM starts
