"""Table operators that work on any DataFrame, parameterised by column names."""
