"""Generic DataFrame operators, independent of the brokerage schema."""
