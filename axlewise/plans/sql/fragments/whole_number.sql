('UBIGINT', 'BIGINT')
