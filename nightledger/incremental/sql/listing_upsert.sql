WITH originals AS (SELECT COLUMNS(lambda name: name <> 'description') FROM listings),
latest AS (
    SELECT * EXCLUDE (scraped_at, received_at) FROM listing_updates
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY scraped_at DESC, update_id DESC) = 1),
records AS (SELECT * FROM originals UNION ALL BY NAME SELECT * FROM latest),
variants AS (
    SELECT id, count(*) AS variants FROM (SELECT DISTINCT * EXCLUDE (update_id) FROM records)
    GROUP BY id)
SELECT records.*,
       CASE WHEN id NOT IN (SELECT id FROM listings) THEN 'inserted'
            WHEN variants > 1 THEN 'updated' ELSE 'unchanged' END AS change_type
FROM records JOIN variants USING (id)
WHERE update_id IS NOT NULL OR id NOT IN (SELECT id FROM latest)
