"""Scalar column expressions. All of them are evaluated natively in the JVM."""
