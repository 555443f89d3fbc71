"""Column expressions: record cleaning and planar geometry, all JVM-side."""
