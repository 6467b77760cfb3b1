"""DataFrame operators: pure ``DataFrame -> DataFrame`` steps of the jobs."""
