"""The paged record source and the raw and output layers kept on shared storage."""
