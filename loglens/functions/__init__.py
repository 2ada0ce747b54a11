"""Column expressions (JVM-side, no Python UDFs) for addresses, times, text and JSON."""
