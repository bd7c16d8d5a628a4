"""Models that impute missing order values, forecast demand and segment restaurants."""
