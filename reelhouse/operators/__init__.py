"""DataFrame -> DataFrame operators of the catalogue refresh."""
