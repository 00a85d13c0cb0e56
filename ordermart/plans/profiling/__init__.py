"""Profile an export before it is loaded. All metrics are exact."""
