-- The market rows that pass each saved selection's room types and areas.
-- uses: market_rows
SELECT selection_id, month_names, m.*
FROM slicer_selections JOIN market_rows m
  ON (coalesce(len(room_types), 0) = 0 OR list_contains(room_types, room_type))
 AND (coalesce(len(area_groups), 0) = 0 OR list_contains(area_groups, neighbourhood_group_cleansed))
