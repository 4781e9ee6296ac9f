"""Column expressions for numeric operations, line-based text formats and UTC dates."""
