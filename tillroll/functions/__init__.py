"""Column expressions. All run in the JVM, return null for unparseable input and ignore the session time zone."""
