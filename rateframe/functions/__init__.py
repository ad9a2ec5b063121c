"""Column expressions: text normalisation, labels, seeded hashes, missing-value tests."""
