SELECT * EXCLUDE (edition, in_month) FROM wide
