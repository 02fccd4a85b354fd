"""Column expressions for text, time, geodesy and regions. All run natively in the JVM."""
