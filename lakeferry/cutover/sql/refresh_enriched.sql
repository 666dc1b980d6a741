SELECT * EXCLUDE (edition, in_month) FROM wide_editions WHERE edition = 'merged'
