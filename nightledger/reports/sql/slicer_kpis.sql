-- uses: selected_rows
SELECT selection_id, count(DISTINCT id) AS listing_count,
       count(booked_flag) FILTER (in_months) AS nights,
       avg(booked_flag) FILTER (in_months) AS booking_rate,
       avg(price) FILTER (in_months) AS average_daily_price,
       (sum(revenue) FILTER (in_months))::DECIMAL(22, 2) AS estimated_revenue,
       estimated_revenue::DOUBLE / nullif(listing_count, 0) AS revenue_per_listing
FROM slicer_selections
LEFT JOIN (SELECT *, coalesce(len(month_names), 0) = 0
                     OR list_contains(month_names, monthname(date)) AS in_months
           FROM selected_rows) USING (selection_id)
GROUP BY selection_id
