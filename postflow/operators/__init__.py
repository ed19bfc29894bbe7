"""DataFrame operators: each takes and returns a DataFrame, batch or streaming."""
