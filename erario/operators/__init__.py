"""Generic DataFrame operators, independent of the municipal finance domain."""
