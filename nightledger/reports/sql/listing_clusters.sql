-- uses: listing_distances
WITH RECURSIVE
links AS MATERIALIZED (SELECT here, there FROM listing_distances WHERE metres <= 100),
reachable AS (
    SELECT here AS listing_id, there AS member FROM links
    UNION
    SELECT listing_id, there FROM reachable JOIN links ON here = member)
SELECT listing_id, min(member) AS cluster_id, count(*) AS cluster_size
FROM reachable GROUP BY listing_id
