"""Column expressions for timestamps, numbers, spreads and symbols. All run natively in the JVM."""
