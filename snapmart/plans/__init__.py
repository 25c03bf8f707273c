"""DataFrame-to-DataFrame transformations. Jobs decide which results are persisted."""
