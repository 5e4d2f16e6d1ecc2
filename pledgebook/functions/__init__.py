"""Column expressions. All run in the JVM, in any session time zone, with or without ANSI mode."""
