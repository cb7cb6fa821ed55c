(window_end + INTERVAL 5 SECOND <= (SELECT max(timestamp) FROM kept))
