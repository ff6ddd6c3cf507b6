-- What a quarantining load makes of each fact record.
-- uses: build_fact_availability, dimension_outcomes
SELECT * EXCLUDE (flaw),
       coalesce(flaw, if(row_number() OVER (PARTITION BY listing_id, date_id, flaw
                                            ORDER BY booked_flag DESC, price) = 1,
                         'loaded', 'repeated_key')) AS outcome
FROM (SELECT f.*,
             CASE WHEN listing_id IS NULL OR date_id IS NULL OR price IS NULL THEN 'null_value'
                  WHEN available_flag + booked_flag <> 1 THEN 'bad_flags'
                  WHEN d.outcome IS DISTINCT FROM 'loaded' THEN 'no_parent' END AS flaw
      FROM build_fact_availability f
      LEFT JOIN dimension_outcomes d ON table_name = 'dim_listing' AND row_key = listing_id)
