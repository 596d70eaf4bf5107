"""Models that impute missing values in new records. Model size is independent of data volume."""
