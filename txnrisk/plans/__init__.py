"""Jobs over a data folder: each reads its input tables and returns (or writes) its result."""
