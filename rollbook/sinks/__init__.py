"""Writers for snapshots, published tables, named report files and incrementally updated tables."""
