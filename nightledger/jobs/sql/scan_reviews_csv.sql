-- uses: delivered_records
SELECT file_id, try_cast(cells[list_position(header, 'listing_id')] AS BIGINT) AS listing_id,
       try_cast(cells[list_position(header, 'id')] AS BIGINT) AS id,
       cells[list_position(header, 'date')] AS date
FROM delivered_records
WHERE kind = 'reviews' AND position > 1
