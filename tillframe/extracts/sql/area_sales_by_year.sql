SELECT
    area_id,
    (sum(act_sales) FILTER (year(sale_date) = 2012))::DOUBLE AS sales_y0,
    (sum(act_sales) FILTER (year(sale_date) = 2013))::DOUBLE AS sales_y1
FROM coffee_facts
GROUP BY ALL
