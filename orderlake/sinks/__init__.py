"""Writers: header CSV files (one per order day), JSON array documents, JDBC tables."""
