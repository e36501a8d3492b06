SELECT city, year, round(avg(daysonmarket)::VARCHAR::DECIMAL(38, 18), 1)::DOUBLE AS half_up,
    printf('%.1f', avg(daysonmarket))::DOUBLE AS half_even
FROM listings
GROUP BY city, year
