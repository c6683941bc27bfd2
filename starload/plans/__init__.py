"""The star schema and the plans that build it. Plans return DataFrames and perform no writes."""
