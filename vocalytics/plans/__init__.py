"""Jobs over the typed tables; each has a ``run_*(spark, root)`` entry."""
