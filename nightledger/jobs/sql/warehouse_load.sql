-- uses: load_order, dimension_outcomes, build_fact_availability
SELECT *, if(status = 'loaded', file_rows, 0) AS loaded_rows
FROM (SELECT table_name, load_order, count(bad) AS file_rows, count(*) FILTER (bad) AS bad_rows,
             CASE WHEN sum(bad_rows) OVER (ORDER BY load_order) > bad_rows THEN 'skipped'
                  WHEN bad_rows > 0 THEN 'refused' ELSE 'loaded' END AS status
      FROM load_order
      LEFT JOIN (SELECT table_name, outcome IN ('bad_type', 'null_value') AS bad
                 FROM dimension_outcomes
                 UNION ALL
                 SELECT 'fact_availability',
                        listing_id IS NULL OR date_id IS NULL OR price IS NULL
                        OR available_flag + booked_flag <> 1
                        OR listing_id NOT IN (SELECT id FROM listings)
                        OR count(*) OVER (PARTITION BY listing_id, date_id) > 1
                 FROM build_fact_availability) USING (table_name)
      GROUP BY table_name, load_order)
