SELECT make_name, model_name, count(*) AS num_auto,
    exp(-regr_slope(ln(price), year)) AS yearly_retention, max(year) AS newest_year,
    exp(regr_intercept(ln(price), year) + regr_slope(ln(price), year) * max(year)) AS newest_price
FROM listings
WHERE @comparable AND year BETWEEN 2000 AND 2030
GROUP BY make_name, model_name
HAVING count(*) >= 10 AND count(DISTINCT year) >= 2
