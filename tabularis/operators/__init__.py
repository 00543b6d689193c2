"""Feature, statistics, sampling and metric operators over DataFrames."""
