"""Column expressions used by the operators; all are JVM-side built-ins."""
