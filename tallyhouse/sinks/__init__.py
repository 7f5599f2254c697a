"""Fault-tolerant table sinks that make interrupted jobs safe to rerun."""
