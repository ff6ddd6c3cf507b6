-- uses: build_fact_availability
SELECT coalesce(date_id // 100, 0) AS month_id, count(*) AS row_count,
       count(DISTINCT listing_id) AS listing_count, min(date_id) AS first_date_id,
       max(date_id) AS last_date_id,
       coalesce(sum(f.estimated_revenue), 0)::DECIMAL(22, 2) AS estimated_revenue
FROM build_fact_availability f GROUP BY 1
