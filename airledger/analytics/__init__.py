"""Reports on the recordings: data quality, session coverage, traffic, aircraft and their tracks."""
