"""Stage source files as raw text, and parse the staged text into typed order lines."""
