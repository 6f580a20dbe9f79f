"""Column-level building blocks: each function maps Columns to a Column."""
