WITH plain AS (
    SELECT listing_id, listed_date,
        regexp_replace(regexp_replace(
            COLUMNS('^(.*legroom|height|length|wheelbase|width|.*volume|.*seating|power|torque)$'),
            '(\d),(\d)', '\1\2', 'g'), '(\d),(\d)', '\1\2', 'g')
    FROM listings
)
SELECT listing_id, @listed_on AS listed_on,
    TRY_CAST(regexp_extract(back_legroom, '^(\d+(\.\d+)?) in$', 1) AS DOUBLE) AS back_legroom_in,
    TRY_CAST(regexp_extract(front_legroom, '^(\d+(\.\d+)?) in$', 1) AS DOUBLE) AS front_legroom_in,
    TRY_CAST(regexp_extract(height, '^(\d+(\.\d+)?) in$', 1) AS DOUBLE) AS height_in,
    TRY_CAST(regexp_extract(length, '^(\d+(\.\d+)?) in$', 1) AS DOUBLE) AS length_in,
    TRY_CAST(regexp_extract(wheelbase, '^(\d+(\.\d+)?) in$', 1) AS DOUBLE) AS wheelbase_in,
    TRY_CAST(regexp_extract(width, '^(\d+(\.\d+)?) in$', 1) AS DOUBLE) AS width_in,
    TRY_CAST(regexp_extract(fuel_tank_volume, '^(\d+(\.\d+)?) gal$', 1) AS DOUBLE) AS tank_gal,
    TRY_CAST(regexp_extract(maximum_seating, '^(\d+) seats$', 1) AS INTEGER) AS seats,
    TRY_CAST(regexp_extract(power, '^(\d+(\.\d+)?) hp( @ \d+ RPM)?$', 1) AS DOUBLE) AS power_hp,
    TRY_CAST(regexp_extract(power, '^\d+(\.\d+)? hp @ (\d+) RPM$', 2) AS INTEGER) AS power_rpm,
    TRY_CAST(regexp_extract(torque, '^(\d+(\.\d+)?) lb-ft( @ \d+ RPM)?$', 1) AS DOUBLE)
        AS torque_lbft,
    TRY_CAST(regexp_extract(torque, '^\d+(\.\d+)? lb-ft @ (\d+) RPM$', 2) AS INTEGER) AS torque_rpm
FROM plain
