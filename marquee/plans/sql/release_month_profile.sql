SELECT CAST(month(release_date) AS INTEGER) AS release_month, count(*) AS movies,
       sum(revenue) AS total_revenue, avg(vote_average) AS avg_vote
FROM cur WHERE release_date IS NOT NULL
GROUP BY ALL
