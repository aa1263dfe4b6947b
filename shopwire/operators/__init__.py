"""DataFrame -> DataFrame operators of the feed; they do no I/O of their own."""
