"""Remove duplicate passages using suffix arrays built on disk."""
