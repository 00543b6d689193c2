"""End-to-end jobs over named tables: one function per job, taking (spark, tables folder)."""
