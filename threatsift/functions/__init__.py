"""Column expressions for log text. All run in the JVM and return null on invalid input."""
