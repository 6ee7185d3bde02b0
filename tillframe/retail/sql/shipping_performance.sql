SELECT year(order_date)::INT AS order_year, ship_mode, priority,
    count(*) AS line_count,
    count(*) FILTER (ship_date IS NULL) AS unshipped_lines,
    count(*) FILTER (ship_date < order_date) AS misdated_lines,
    avg(wait) AS avg_days,
    quantile_disc(wait, 0.5)::INT AS median_days,
    quantile_disc(wait, 0.95)::INT AS p95_days,
    avg(ship_cost) AS avg_ship_cost
FROM (SELECT *, if(ship_date >= order_date, ship_date - order_date, NULL) AS wait FROM order_lines)
GROUP BY ALL
