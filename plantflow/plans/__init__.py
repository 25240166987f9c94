"""Batch jobs over a plant folder; each is a function of ``(spark, tables_dir)``."""
