"""Customer identity resolution: find duplicate customers in the sources and build one master record for each."""
