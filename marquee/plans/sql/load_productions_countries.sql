SELECT DISTINCT movie_id, country_id, file_date FROM productions_countries WHERE country_id IS NOT NULL
