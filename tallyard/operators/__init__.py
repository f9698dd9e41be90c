"""Domain-agnostic DataFrame operators, parameterized by column names or a table spec."""
