"""Reports on data quality, stop matching, trends, trips, fares and geography."""
