"""Writers for files, JDBC tables, key-value stores and topics."""
