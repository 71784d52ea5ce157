"""Reading tables, writing table versions and serializing results."""
