"""Column expressions for timestamps, paths and raw JSON or CSV text. All run inside the JVM."""
