"""Column-level functions: pure Spark expressions, evaluated inside whole-stage codegen."""
