"""Column-level building blocks: patch geometry and feature expressions."""
