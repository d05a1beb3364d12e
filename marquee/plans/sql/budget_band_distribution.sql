SELECT CAST(floor(year_release_date / 10) * 10 AS INTEGER) AS decade,
       CASE WHEN budget IS NULL THEN 'missing' WHEN budget <= 0 THEN 'zero'
            WHEN budget < 1000000 THEN 'under_1m' WHEN budget < 10000000 THEN '1m_10m'
            WHEN budget < 100000000 THEN '10m_100m' ELSE '100m_plus' END AS band,
       count(*) AS movies
FROM cur GROUP BY ALL
