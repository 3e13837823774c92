"""Column builders: pure JVM-side expressions, safe inside whole-stage codegen."""
