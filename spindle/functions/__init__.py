"""Column-expression builders; everything stays inside JVM codegen."""
