"""Column-level functions: instants, wire text and message codecs."""
