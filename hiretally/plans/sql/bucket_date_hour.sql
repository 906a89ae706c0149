SELECT create_time, dates AS date, hours AS hour FROM timed
