"""Reading and writing tables: Parquet tables, CSV files, JDBC databases and layered (bronze/silver) tables."""
