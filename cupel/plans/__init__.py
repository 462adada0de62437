"""Jobs that build each layer: CSV feeds to bronze, bronze to silver, and silver to the gold star schema."""
