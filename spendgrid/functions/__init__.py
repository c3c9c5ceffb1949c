"""Column expressions used inside the operators (all JVM-side except the fuzzy scorer)."""
