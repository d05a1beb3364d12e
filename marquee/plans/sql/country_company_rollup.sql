, triples AS (
  SELECT a.country_id, b.company_id, a.movie_id, c.revenue
  FROM cur_country a JOIN cur_company b ON a.movie_id = b.movie_id JOIN cur c ON c.movie_id = a.movie_id)
SELECT 'country_company' AS level, country_id, company_id, count(*) AS movies, sum(revenue) AS revenue
FROM triples GROUP BY country_id, company_id
UNION ALL
SELECT 'country', country_id, CAST(NULL AS BIGINT), count(*), sum(revenue)
FROM (SELECT DISTINCT a.country_id, a.movie_id, c.revenue FROM cur_country a JOIN cur c ON c.movie_id = a.movie_id) GROUP BY country_id
UNION ALL
SELECT 'all', CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), count(*), sum(revenue)
FROM (SELECT DISTINCT a.movie_id, c.revenue FROM cur_country a JOIN cur c ON c.movie_id = a.movie_id)
