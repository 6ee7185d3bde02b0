WITH months AS (
    SELECT
        area_id,
        date_trunc('month', sale_date)::DATE AS sale_month,
        sum(act_sales) AS sales,
        sum(bud_sales) AS budget
    FROM coffee_facts
    JOIN coffee_areas USING (area_id)
    WHERE sale_date IS NOT NULL
    GROUP BY ALL
),
running AS (
    SELECT *, sum(sales) OVER so_far AS sales_so_far, sum(budget) OVER so_far AS budget_so_far
    FROM months
    WINDOW so_far AS (PARTITION BY area_id, year(sale_month) ORDER BY sale_month)
)
SELECT
    area_id,
    sale_month,
    sales::DOUBLE AS act_sales,
    budget::DOUBLE AS bud_sales,
    sales_so_far::DOUBLE AS ytd_sales,
    budget_so_far::DOUBLE AS ytd_budget,
    round((100 * (sales_so_far - budget_so_far) / nullif(budget_so_far, 0))::DECIMAL(38, 10), 2)::DOUBLE AS ytd_diff_pct
FROM running
