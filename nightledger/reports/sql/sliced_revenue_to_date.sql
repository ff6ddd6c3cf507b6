-- uses: selected_rows, build_dim_date
SELECT s.selection_id, d.date,
       (sum(revenue) FILTER (month(t.date) = d.month))::DECIMAL(22, 2) AS revenue_mtd,
       (sum(revenue) FILTER (quarter(t.date) = d.quarter))::DECIMAL(22, 2) AS revenue_qtd,
       sum(revenue)::DECIMAL(22, 2) AS revenue_ytd
FROM slicer_selections s
JOIN build_dim_date d ON coalesce(len(month_names), 0) = 0 OR list_contains(month_names, month_name)
LEFT JOIN (SELECT selection_id, date, sum(revenue) AS revenue FROM selected_rows GROUP BY ALL) t
       ON t.selection_id = s.selection_id AND year(t.date) = d.year AND t.date <= d.date
GROUP BY ALL
