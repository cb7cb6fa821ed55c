(speed > 100 AND fuel_level > 15)
