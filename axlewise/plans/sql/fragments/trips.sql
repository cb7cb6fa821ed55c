(SELECT *, count(*) FILTER (silence > 300) OVER ${timeline} AS trip
 FROM (SELECT *, epoch(timestamp - lag(timestamp) OVER ${timeline}) AS silence FROM kept))
