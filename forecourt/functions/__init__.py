"""Column expressions for numbers, prices, dates, text and CSV records. All run in the JVM."""
