-- uses: delivered_listing_records
SELECT * EXCLUDE (file_id, position)
FROM delivered_listing_records
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_id DESC, position DESC) = 1
