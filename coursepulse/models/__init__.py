"""MLlib workflows: feature preparation, tuned regression and classification, clustering sweeps
and ALS recommendations. Fitting is distributed by MLlib; every metric is a DataFrame aggregate."""
