SELECT make_name, model_name, count(*) AS count FROM listings GROUP BY ALL
