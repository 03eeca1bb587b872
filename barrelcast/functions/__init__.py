"""Column expressions. Every function here takes and returns ``Column`` objects and stays JVM-side."""
