SELECT DISTINCT id AS publisher_id FROM master_publisher
