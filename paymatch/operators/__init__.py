"""DataFrame-to-DataFrame building blocks of the models and jobs."""
