"""Generic DataFrame operators, parameterised by keys, columns and rules, with no retail-specific logic."""
