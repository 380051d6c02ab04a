"""DataFrame operators of the governance jobs.  Each takes DataFrames and
returns a DataFrame; none collects rows to the driver."""
