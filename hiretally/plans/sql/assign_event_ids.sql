WITH counted AS (SELECT *, epoch_us(ts)::HUGEINT * 10 + 122192928000000000 AS elapsed FROM events),
fitted AS (SELECT *, if(elapsed >= 0 AND elapsed < 1::BIGINT << 60, elapsed, NULL)::BIGINT AS ticks FROM counted)
SELECT event_id,
       printf('%08x-%04x-1%03x-8000-%012x', ticks & 4294967295, (ticks >> 32) & 65535, ticks >> 48,
              event_id & 281474976710655) AS create_time,
       if(ticks IS NULL, NULL, strftime(make_timestamp(epoch_us(ts)), '%Y-%m-%d %H:%M:%S')) AS ts
FROM fitted
