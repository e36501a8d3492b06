SELECT line_id, city, daysonmarket, description, make_name, model_name, year, price
FROM @line_fields
