"""End-to-end plans: the layers wired over a folder of tables, and one
function per published query taking ``(spark, tables_root)``."""
