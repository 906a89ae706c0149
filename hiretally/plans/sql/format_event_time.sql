SELECT create_time, strftime(moment, '%Y-%m-%d %H:%M:%S') AS ts FROM timed
