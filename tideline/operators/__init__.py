"""DataFrame operators: cleaning, hourly grids, gap filling, quality, features,
spatial features, forecast scoring, ensembles and models."""
