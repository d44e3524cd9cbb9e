"""Reading source tables and writing results, on any Hadoop file system or over JDBC."""
