SELECT * REPLACE (make_timestamp(epoch_us(write_time)) AS write_time) FROM tracking
