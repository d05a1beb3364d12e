SELECT company_id, min(file_date) AS first_file_date, max(file_date) AS last_file_date,
       count(DISTINCT file_date) AS batches, count(DISTINCT company_name) AS names, count(*) AS rows
FROM productions_companies GROUP BY company_id
