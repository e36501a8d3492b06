SELECT * FROM listing_lines WHERE NOT starts_with(line, 'vin,back_legroom,')
