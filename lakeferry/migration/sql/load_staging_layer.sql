SELECT * FROM layer_sizes WHERE layer IN ('staging', 'errors')
