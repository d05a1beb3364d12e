SELECT country_id, country_name FROM countries_d
