"""Column functions: the Avro codec for reading payloads, UTF-8 and unit-id checks."""
