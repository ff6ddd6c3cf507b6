-- uses: delivered_records
SELECT file_id, try_cast(cells[list_position(header, 'listing_id')] AS BIGINT) AS listing_id,
       cells[list_position(header, 'date')] AS date,
       cells[list_position(header, 'available')] AS available,
       cells[list_position(header, 'price')] AS price
FROM delivered_records
WHERE kind = 'calendar' AND position > 1
