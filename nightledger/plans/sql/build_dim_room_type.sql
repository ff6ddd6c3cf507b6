SELECT row_number() OVER (ORDER BY room_type)::INT AS room_type_id, room_type
FROM (SELECT DISTINCT coalesce(room_type, 'Unknown') AS room_type FROM listings)
