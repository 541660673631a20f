"""Column expressions for timestamps, periods and proration. All of them run in the JVM."""
