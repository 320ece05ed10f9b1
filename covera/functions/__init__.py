"""Column-level functions: every one returns a Spark Column and runs inside code generation."""
