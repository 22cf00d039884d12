"""Writing stored tables: catalog tables, partitioned folders and JDBC."""
