SELECT make_name, model_name, @years(';') AS years FROM listings GROUP BY make_name, model_name
