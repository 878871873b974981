SELECT * FROM corrected
