"""Column expressions that use only built-in functions, so they are evaluated in the JVM."""
