"""Statistical models of the portfolio. Spark aggregates the rows, and solvers use only per-parameter totals."""
