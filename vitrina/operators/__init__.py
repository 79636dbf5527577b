"""DataFrame operators: cleaning, sampling, features, recommenders, metrics,
data quality and sales analytics. Each takes and returns DataFrames."""
