"""DataFrame -> DataFrame operators of the ticket and document jobs."""
