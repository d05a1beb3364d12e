SELECT DISTINCT movie_id, language_id, file_date FROM movies_languages WHERE language_id IS NOT NULL
