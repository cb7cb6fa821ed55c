(SELECT * FROM ${messages} WHERE timestamp IS NOT NULL)
