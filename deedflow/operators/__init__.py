"""Generic DataFrame operators, parameterized by column name, with no property sales logic."""
