"""DataFrame -> DataFrame operators over topic records and daily indices."""
