to_timestamp(floor(epoch(timestamp) / 10) * 10) AS window_start,
to_timestamp(floor(epoch(timestamp) / 10) * 10 + 10) AS window_end
