"""Column functions built entirely from native Spark expressions that run in the JVM."""
