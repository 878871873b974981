SELECT * EXCLUDE (orden) FROM resolver
