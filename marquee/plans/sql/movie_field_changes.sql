, ordered AS (
  SELECT movie_id, file_date,
         lag(file_date) OVER w AS previous_file_date,
         lag(budget) OVER w AS p_budget, lag(duration_time) OVER w AS p_duration_time,
         lag(popularity) OVER w AS p_popularity, lag(release_date) OVER w AS p_release_date,
         lag(revenue) OVER w AS p_revenue, lag(title) OVER w AS p_title,
         lag(vote_average) OVER w AS p_vote_average, lag(vote_count) OVER w AS p_vote_count,
         lag(year_release_date) OVER w AS p_year_release_date,
         budget, duration_time, popularity, release_date, revenue, title, vote_average,
         vote_count, year_release_date
  FROM movies WINDOW w AS (PARTITION BY movie_id ORDER BY file_date))
SELECT movie_id, file_date, previous_file_date,
       list_filter([
         CASE WHEN budget IS DISTINCT FROM p_budget THEN 'budget' END,
         CASE WHEN duration_time IS DISTINCT FROM p_duration_time THEN 'duration_time' END,
         CASE WHEN popularity IS DISTINCT FROM p_popularity THEN 'popularity' END,
         CASE WHEN release_date IS DISTINCT FROM p_release_date THEN 'release_date' END,
         CASE WHEN revenue IS DISTINCT FROM p_revenue THEN 'revenue' END,
         CASE WHEN title IS DISTINCT FROM p_title THEN 'title' END,
         CASE WHEN vote_average IS DISTINCT FROM p_vote_average THEN 'vote_average' END,
         CASE WHEN vote_count IS DISTINCT FROM p_vote_count THEN 'vote_count' END,
         CASE WHEN year_release_date IS DISTINCT FROM p_year_release_date THEN 'year_release_date' END
       ], lambda x: x IS NOT NULL) AS changed_columns
FROM ordered WHERE previous_file_date IS NOT NULL
