"""DataFrame -> DataFrame operators of the settlement and audit jobs."""
