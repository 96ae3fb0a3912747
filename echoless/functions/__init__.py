"""Column expressions for loosely typed JSON, event timestamps, binary data and Avro messages."""
