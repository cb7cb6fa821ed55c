('UBIGINT', 'BIGINT', 'DOUBLE')
