SELECT max(ts) AS source_mark FROM tracking
