"""DataFrame -> DataFrame building blocks of the fraud jobs."""
