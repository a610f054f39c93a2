"""Shop metrics and detectors, implemented as transformations on event DataFrames."""
