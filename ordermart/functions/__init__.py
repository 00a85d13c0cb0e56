"""Column expressions for the data mart. All use built-in Spark functions rather than UDFs."""
