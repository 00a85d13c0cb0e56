"""Load staged order lines into the star schema and publish it."""
