SELECT l.country_id, d.country_name, count(*) AS movies, sum(c.budget) AS total_budget,
       sum(c.revenue) AS total_revenue, avg(c.revenue) AS avg_revenue
FROM cur_country l JOIN cur c ON l.movie_id = c.movie_id JOIN countries_d d ON l.country_id = d.country_id
GROUP BY l.country_id, d.country_name
