"""The shop's jobs: order handling, dimension loads, sales facts, data quality, estimates
and models. Each has a ``run_<job>(spark, tables_dir)`` wrapper."""
