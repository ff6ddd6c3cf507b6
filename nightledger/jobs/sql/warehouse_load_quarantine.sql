-- uses: dimension_outcomes, fact_outcomes
SELECT table_name, outcome, count(*) AS row_count, NULL::DECIMAL(22, 2) AS estimated_revenue
FROM dimension_outcomes GROUP BY table_name, outcome
UNION ALL
SELECT 'fact_availability', outcome, count(*), sum(estimated_revenue)::DECIMAL(22, 2)
FROM fact_outcomes GROUP BY outcome
