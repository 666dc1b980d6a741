SELECT * FROM layer_sizes
