"""Where messages and readings live: topics (file dumps or Kafka) and keyed tables."""
