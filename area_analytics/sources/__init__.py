"""Reading and writing: table folders, landing lines, CSV, Parquet, the catalog and exports."""
