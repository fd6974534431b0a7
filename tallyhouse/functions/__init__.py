"""Column expressions for parsing and cleaning values. All of them run inside the JVM."""
