"""Writers: partitioned detail files, key-value hashes, topics and JDBC tables."""
