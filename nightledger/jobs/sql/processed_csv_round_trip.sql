-- uses: build_dim_listing, check_column_types
SELECT * REPLACE (
    nullif(listing_name, '') AS listing_name, nullif(host_name, '') AS host_name,
    nullif(property_type, '') AS property_type, nullif(bed_type, '') AS bed_type,
    accommodates::SMALLINT AS accommodates, bathrooms::TEXT::DECIMAL(5, 2) AS bathrooms,
    bedrooms::TEXT::DECIMAL(5, 2) AS bedrooms, beds::TEXT::DECIMAL(5, 2) AS beds,
    review_scores_rating::TEXT::DECIMAL(5, 2) AS review_scores_rating,
    reviews_per_month::TEXT::DECIMAL(8, 2) AS reviews_per_month)
FROM build_dim_listing
WHERE listing_id NOT IN (SELECT row_key FROM check_column_types WHERE table_name = 'dim_listing')
