SELECT DISTINCT movie_id, company_id, file_date FROM movies_companies WHERE company_id IS NOT NULL
