"""DataFrame-to-DataFrame operators: the building blocks of the jobs."""
