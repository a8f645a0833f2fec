"""Column-level helpers: JVM-side expressions shared by the operators."""
