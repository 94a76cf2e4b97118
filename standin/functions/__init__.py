"""Column builders: keyed draws, random strings and derivations."""
