SELECT * EXCLUDE (edition, occurrence) FROM masters WHERE edition = 'current'
