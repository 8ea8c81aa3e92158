"""Plans: whole jobs over input tables, each a function of (spark, tables_dir, ...)."""
