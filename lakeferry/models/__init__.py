"""Statistical models of valid data, used to impute missing values and detect corruption."""
