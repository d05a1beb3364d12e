SELECT l.company_id, c.year_release_date, count(*) AS movies, sum(c.budget) AS total_budget,
       sum(c.revenue) AS total_revenue
FROM cur_company l JOIN cur c ON l.movie_id = c.movie_id
WHERE c.year_release_date IS NOT NULL
GROUP BY ALL
