"""DataFrame-to-DataFrame operators. Column roles are parameters; defaults follow the data model."""
