-- uses: overview_kpis, daily_trend, month_name_summary, listing_map, area_summary, area_matrix
-- uses: top_neighbourhoods_by_price, room_type_summary, booking_rate_heatmap
-- uses: top_listings_by_revenue
SELECT 'overview_kpis' AS dataset, count(*) AS row_count,
       sum(estimated_revenue)::DECIMAL(22, 2) AS revenue_total
FROM overview_kpis
UNION ALL
SELECT 'daily_trend', count(*), sum(estimated_revenue)::DECIMAL(22, 2)
FROM daily_trend
UNION ALL
SELECT 'month_name_summary', count(*), sum(estimated_revenue)::DECIMAL(22, 2)
FROM month_name_summary
UNION ALL
SELECT 'listing_map', count(*), sum(estimated_revenue)::DECIMAL(22, 2)
FROM listing_map
UNION ALL
SELECT 'area_summary', count(*), sum(estimated_revenue)::DECIMAL(22, 2)
FROM area_summary
UNION ALL
SELECT 'area_matrix', count(*), sum(estimated_revenue)::DECIMAL(22, 2)
FROM area_matrix
UNION ALL
SELECT 'top_neighbourhoods_by_price', count(*), NULL
FROM top_neighbourhoods_by_price
UNION ALL
SELECT 'room_type_summary', count(*), sum(estimated_revenue)::DECIMAL(22, 2)
FROM room_type_summary
UNION ALL
SELECT 'booking_rate_heatmap', count(*), NULL
FROM booking_rate_heatmap
UNION ALL
SELECT 'top_listings_by_revenue', count(*), sum(estimated_revenue)::DECIMAL(22, 2)
FROM top_listings_by_revenue
