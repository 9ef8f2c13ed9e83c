"""DataFrame -> DataFrame operators over filing records and the tables built from them."""
