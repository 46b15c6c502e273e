"""Reading raw extracts and writing targets: Parquet, delimited text, JDBC."""
