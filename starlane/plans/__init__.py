"""The jobs and queries.  Each module keeps DuckDB SQL stating a query's result beside it."""
