SELECT *
FROM listing_lines
WHERE line_id IN (SELECT line_id FROM @line_fields WHERE field_count >= 66)
