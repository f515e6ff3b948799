"""Column expressions: timestamp parsing and the derived columns of the marts."""
