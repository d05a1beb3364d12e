SELECT DISTINCT movie_id, genre_id, file_date FROM movies_genres WHERE genre_id IS NOT NULL
