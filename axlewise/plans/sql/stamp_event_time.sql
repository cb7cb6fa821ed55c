SELECT * FROM ${stamped}
