, pair_revenue AS (
  SELECT a.country_id, b.company_id, sum(c.revenue) AS revenue
  FROM cur_country a JOIN cur_company b ON a.movie_id = b.movie_id JOIN cur c ON c.movie_id = a.movie_id
  WHERE c.revenue IS NOT NULL
  GROUP BY ALL),
ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY country_id ORDER BY revenue DESC) AS INTEGER) AS rank
  FROM pair_revenue)
SELECT country_id, company_id, revenue, rank FROM ranked WHERE rank <= 10
