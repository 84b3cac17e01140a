"""Whole jobs and query functions of ``(spark, tables_dir)``."""
