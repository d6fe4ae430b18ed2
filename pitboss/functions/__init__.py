"""Column expressions for time, ratios and alert text. All of them run inside the JVM."""
