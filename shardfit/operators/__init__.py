"""DataFrame operators. They may depend on column names, but not on table names or paths."""
