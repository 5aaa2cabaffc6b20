"""Writers for Parquet, CSV, GeoJSON and GeoParquet, and tables that are updated in place."""
