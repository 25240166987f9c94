"""Spark jobs for process-plant telemetry.

Heat exchangers and distillation columns send readings as Kafka messages
holding one bare Avro datum each. This package decodes those topics into
typed readings, loads them into keyed time-series tables, streams them, and
runs monitoring, data-quality and analytics jobs over topics and tables.
"""
