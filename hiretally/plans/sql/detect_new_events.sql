SELECT (SELECT max(ts) FROM tracking) AS source_mark,
       mark AS warehouse_mark,
       EXISTS (SELECT 1 FROM tracking WHERE ts > mark) AS has_new_events,
       (SELECT count(*) FROM tracking WHERE ts >= mark) AS pending_rows,
       (SELECT count(*) FROM tracking WHERE ts = mark) AS boundary_rows
FROM warehouse_mark
