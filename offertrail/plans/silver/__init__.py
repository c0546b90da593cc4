"""Silver layer: typed logs, the wide daily table and daily totals."""
