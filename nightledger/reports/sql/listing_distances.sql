-- The great-circle distance of every two listings on the globe that are roughly level.
WITH placed AS (
    SELECT id, radians(latitude) AS north, radians(longitude) AS east
    FROM listings WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)
SELECT a.id AS here, b.id AS there,
       2 * 6371000 * asin(least(1, sqrt(
           sin((a.north - b.north) / 2) ** 2
           + cos(a.north) * cos(b.north) * sin((a.east - b.east) / 2) ** 2))) AS metres
FROM placed a JOIN placed b ON b.north BETWEEN a.north - 0.00005 AND a.north + 0.00005
